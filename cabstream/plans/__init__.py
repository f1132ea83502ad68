"""Named jobs: each takes ``(spark, folder)``, reads the tables it needs from the
folder of Parquet tables and returns the job's result as a DataFrame.

Reference SQL for some jobs lives beside this package as ``<name>.sql`` files
(DuckDB dialect over the same tables, registered as views by table name); the
tests compare the jobs with them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating what job ``name`` returns, when there is one."""
    path = os.path.join(_HERE, "sql", f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    folder = os.path.join(_HERE, "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
