"""SQL statements of what some queries return, for checking the Spark jobs.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; the
shared stages (current snapshot rows, analysis-ready customers, the
line-level fact) are in ``sql/pipeline_stages.sql`` and are prepended as
common table expressions.  The statements are written for DuckDB over
views named after the source tables.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
STAGES_FILE = "pipeline_stages.sql"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as handle:
        return handle.read()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_query(name: str) -> str:
    """Complete statement for query ``name``, stages included."""
    body = _strip_comments(_read(f"{name}.sql")).strip()
    stages = _strip_comments(_read(STAGES_FILE)).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {stages},\n{body[5:]}"
    return f"WITH {stages}\n{body}"


def oracle_queries() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR)
                   if f.endswith(".sql") and f != STAGES_FILE)
    return {name: reference_query(name) for name in names}
