WITH c AS (
  SELECT list_name, line_no, regexp_replace(line, '\r$', '') AS l
  FROM device_lists WHERE list_name LIKE '%.csv' AND line_no > 1
),
f AS (
  SELECT list_name, line_no,
         CASE WHEN starts_with(l, '"') THEN replace(regexp_extract(l, '^"((?:[^"]|"")*)"', 1), '""', '"')
              ELSE regexp_extract(l, '^([^,]*)', 1) END AS device_id
  FROM c
)
SELECT list_name, device_id, CAST(min(line_no) AS INTEGER) AS first_line
FROM f WHERE device_id <> '' GROUP BY list_name, device_id
