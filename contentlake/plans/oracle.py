"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` file in this folder states in plain SQL, over the site
tables registered as views under their names, what the job of that name
returns. The SQL is written in a different form from the Spark plan (for
example correlated subqueries instead of a pivot), so agreement means
something.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load_sql(folder: Path = HERE) -> dict[str, str]:
    """Job name -> reference SQL for every ``.sql`` file of ``folder``."""
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
