"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` and returns a
DataFrame, reading the store's tables from ``tables_dir``."""

import os as _os

_SQL_DIR = _os.path.join(_os.path.dirname(__file__), "sql")


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named as the tables."""
    with open(_os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def expected_sql_names() -> list[str]:
    return sorted(f[:-4] for f in _os.listdir(_SQL_DIR) if f.endswith(".sql"))
