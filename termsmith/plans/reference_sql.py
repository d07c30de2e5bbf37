"""Reference SQL for jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file computes, in DuckDB syntax over the input tables
registered as views under their own names, exactly what the job of the same
name returns.  The tests run both and compare; the SQL is a specification,
not the execution path.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("termsmith.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(job: str) -> str:
    return (resources.files("termsmith.plans") / "sql" / f"{job}.sql").read_text()
