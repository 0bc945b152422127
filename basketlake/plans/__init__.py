"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Several jobs ship a reference SQL text beside their code (``<name>.sql`` in
this folder). It states the job's result with plain joins and aggregates over
the same tables and is used by the test suite as an independent check.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text stored as ``<name>.sql`` beside the job code."""
    return (_HERE / f"{name}.sql").read_text()
