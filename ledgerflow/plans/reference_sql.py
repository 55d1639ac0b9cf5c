"""DuckDB statements that state the result of a query independently of Spark.

Each ``sql/<query>.sql`` file beside this module computes the same rows as the job of
that name over views named after the tables. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Statement text per job name, read from the ``sql`` folder beside this module."""
    folder = resources.files("ledgerflow.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
