"""Reference SQL of jobs whose result can be stated in SQL over the source tables.

Each ``<job>.sql`` file computes what the job of the same name returns,
written in portable SQL over views named after the source tables.  Tests run
it in DuckDB and compare multisets of rows with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
