"""Materializing the shared intermediate of a multi-output job.

A posting writes several outputs (outcomes, invoices, lines, stock, ledger)
from the same validated and keyed requests. Left lazy, each output would
recompute that work; a job that writes them all passes ``reliable`` so the
intermediate is computed once and stored in the shared checkpoint folder,
which also survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stockflow.session import checkpoint_dir

Materialize = Callable[[DataFrame], DataFrame]


def lazy(df: DataFrame) -> DataFrame:
    """Keep the plan as it is (single-output queries)."""
    return df


def reliable(df: DataFrame) -> DataFrame:
    """Compute once into the shared checkpoint folder and cut the lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
