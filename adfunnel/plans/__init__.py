"""The warehouse jobs, one module per subject area.

Each job exists twice: a function over DataFrames (composable, easy to test) and a function
of ``(spark, folder, ...)`` that reads the raw tables of a warehouse folder and runs it.
"""

from pathlib import Path as _Path

_SQL_DIR = _Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns, over tables registered under
    their raw names (release_session_log, session_payload, source_channel_map).

    These statements are an independent specification used to test the Spark plans; they
    pin ``as_of_year`` to 2025 where ages are involved.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
