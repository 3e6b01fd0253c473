"""Labelled texts to learn from, and the fold of documents that is kept out of learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out() -> Column:
    """Whether a document is in the fifth of all documents that no model learns from; false without a ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (a boolean) of about ``limit`` labelled documents, or of all if there are fewer.

    Which documents are taken depends on their ``doc_id`` alone. Held-out
    documents are never among them. A document labelled twice counts as labelled
    if either row says so; null labels don't count. Only the chosen ids are
    broadcast, so their number is bounded by ``limit``.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg((F.max(label) > 0).alias("label"))
    steps = 1_000_000
    share = int(steps * min(1.0, limit / max(1, known.count())))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
