"""DuckDB statements of what some queries return, used to test the Spark jobs."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
