"""Reference SQL for the listing reports.

Each ``sql/<report>.sql`` file states in plain DuckDB SQL, over a view named
``restaurant_listings``, what the report of that name returns. They are
written independently of the Spark code (ordinary windows and joins, exact
integer rounding) so that tests can compare the two on small tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
