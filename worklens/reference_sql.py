"""Reference SQL statements kept beside the operators they describe.

Each ``<query>.sql`` file under a ``sql`` folder of this package states, in
DuckDB's dialect over the raw exports (registered as views under their table
names), what the job of the same name returns with its default parameters.
The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("worklens.operators.sql", "worklens.plans.sql", "worklens.sources.sql")


def reference_sql_names() -> list[str]:
    names = []
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str | None:
    for pkg in _PACKAGES:
        entry = resources.files(pkg).joinpath(f"{name}.sql")
        if entry.is_file():
            return entry.read_text(encoding="utf-8")
    return None
