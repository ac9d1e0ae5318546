"""Reference SQL for the jobs, one file per job, in the DuckDB dialect.

Each text reads the pipeline tables as views under their own names and
states what the job of the same name returns.  The test suite runs both and
compares them; jobs whose result is an estimate, a JSON document or a
stream have no file here and are tested against brute-force computations.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
