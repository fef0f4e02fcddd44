"""Reference SQL for the deterministic jobs, one ``.sql`` file per job in ``sql/``.

Each statement reads the tables as views named after them (card_txn,
synth_txn, txn_predictions, ...) and states, in plain SQL that DuckDB and
Spark SQL both run, what the job of the same name returns with its default
parameters (synthetic run 7001). Tests compare the jobs with these.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    """SQL by job name. ``{run_quality}`` stands for the common tables that score a run against the real rows."""
    scores = (SQL_DIR / "shared" / "run_quality.sql").read_text().strip()
    return {p.stem: p.read_text().replace("{run_quality}", scores) for p in sorted(SQL_DIR.glob("*.sql"))}
