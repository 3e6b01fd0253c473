"""How many tokens a corpus has at any context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.llm.tables import stored
from flightwx.llm.tokens import default_vocabulary, encoder

BLOCK = 1024


def token_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row for each encoded length that occurs in ``docs``, with what holds at that context limit.

    ``documents`` have exactly ``length`` tokens, ``longer`` have more.
    ``whole_tokens`` counts the tokens of documents that fit, ``kept_tokens``
    also what is left of the others once they are cut there, and ``share_whole``
    the share of documents that fit, so the first row at or above a share is
    that quantile. Null texts have no tokens. An empty table gives no rows.
    """
    path = vocabulary or default_vocabulary()

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            lengths = [len(encode(t.as_py() or "")) for t in batch.column(0)]
            values, counts = np.unique(np.array(lengths, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts.astype(np.int64))], ["length", "n"])

    lengths = docs.select("text").mapInArrow(counted, "length long, n long")
    histogram = stored(lengths.groupBy("length").agg(F.sum("n").alias("documents")), "lengths")
    histogram = histogram.withColumn("block", F.floor(F.col("length") / BLOCK))

    # Suffix sums: of whole blocks, then within a block.
    tokens = F.col("length") * F.col("documents")
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t"))
    blocks = blocks.select("block", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in "nt"))
    totals = histogram.agg(F.sum("documents").alias("all_n"), F.sum(tokens).alias("all_t"))
    above = Window.partitionBy("block").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = histogram.join(F.broadcast(blocks), "block").join(F.broadcast(totals))
    sums = sums.withColumn("longer", F.coalesce(F.sum("documents").over(above), F.lit(0)) + F.col("later_n"))
    sums = sums.withColumn("whole_tokens", F.col("all_t") - F.coalesce(F.sum(tokens).over(above), F.lit(0)) - F.col("later_t"))
    kept = F.col("whole_tokens") + F.col("longer") * F.col("length")
    return sums.select("length", "documents", "longer", "whole_tokens", kept.alias("kept_tokens"), (1 - F.col("longer") / F.col("all_n")).alias("share_whole"))
