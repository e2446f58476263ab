WITH txt AS (
  SELECT list_name, regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS device_id, line_no
  FROM device_lists WHERE list_name LIKE '%.txt'
)
SELECT list_name, device_id, CAST(min(line_no) AS INTEGER) AS first_line
FROM txt WHERE device_id <> '' GROUP BY list_name, device_id
