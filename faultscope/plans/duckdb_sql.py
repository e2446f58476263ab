"""DuckDB SQL stating the results of the jobs that SQL can state, one ``.sql`` file per job.

Each file runs over the workload's tables registered as views under their
own names and returns the job's rows; the test suite compares them with the
Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def duckdb_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[: -len(".sql")]] = fh.read()
    return out
