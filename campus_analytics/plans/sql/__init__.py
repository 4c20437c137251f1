"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for what it computes and reads the raw tables by name.
Tests run it on DuckDB over the same Parquet files and compare with the job.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``; ``{accepted}`` expands to the accepted-keys CTE."""
    text = _read(name)
    if "{accepted}" in text:
        text = text.replace("{accepted}", _read("accepted_keys_cte").split("\n", 1)[1])
    return text
