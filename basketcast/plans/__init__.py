"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir``,
writes what the job must persist below the workspace (``basketcast.sources.tables``), and returns
the result as a DataFrame.

Beside the job modules, ``<name>.sql`` files state in DuckDB SQL what some jobs return, over the
input tables registered as views under their names; the tests compare the jobs with them.
"""

from __future__ import annotations

from pathlib import Path


def result_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every ``.sql`` file beside the job modules."""
    here = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
