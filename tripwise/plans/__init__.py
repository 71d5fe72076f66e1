"""Named jobs: each is a function ``(spark, table_dir, **parameters) -> DataFrame``.

Where a job's result can be stated in plain SQL, the statement sits beside
the job's module as ``<job>.sql`` (streaming jobs: in ``streaming/``); it reads the tables as views under their
own names and is used to check the job.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))
# Batch jobs keep their statements here, streaming jobs beside their code.
_SQL_DIRS = [_HERE, os.path.join(os.path.dirname(_HERE), "streaming")]


def reference_sql(name: str) -> str:
    """Text of the SQL statement that states what job ``name`` returns."""
    for folder in _SQL_DIRS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as handle:
                return handle.read()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(f[:-4] for folder in _SQL_DIRS for f in os.listdir(folder) if f.endswith(".sql"))
