"""End-to-end jobs. Each public job is a function of (spark, folder) that reads
the tables it needs from a folder of Parquet tables and returns a DataFrame.

Where a job's answer can be stated in plain SQL, a ``<job>.sql`` file beside
its module holds that statement; the test suite runs it in DuckDB over the
same tables and compares.
"""

from __future__ import annotations

from importlib import resources


def answer_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def answer_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
