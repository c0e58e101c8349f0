"""DuckDB SQL stating what each SQL-expressible job returns.

Each file is named after its job and reads the raw tables as views of the
same names.  The test suite runs these against DuckDB and compares them with
the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of the job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every job that has SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
