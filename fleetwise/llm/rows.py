"""Picking rows of large tables without shuffling their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table of hashes up to this number of rows (about 50 bytes each) travels to every task.
BROADCAST_ROWS = 1_000_000
# Tells rows apart that share an id or have none.
ROW = ["doc_id", "digest"]


def sized(side: DataFrame) -> DataFrame:
    """``side`` with a broadcast hint if a count shows that it is small."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def same_rows(rows: DataFrame, chosen: DataFrame, doc_id: str = "doc_id", digest: Column | None = None) -> tuple[DataFrame, Column]:
    """``chosen`` (doc_id, digest), broadcast if small, and what joins ``rows`` with it."""
    chosen = sized(chosen.select(F.col("doc_id").alias("chosen_id"), F.col("digest").alias("chosen_digest")))
    return chosen, rows[doc_id].eqNullSafe(F.col("chosen_id")) & ((rows["digest"] if digest is None else digest) == F.col("chosen_digest"))
