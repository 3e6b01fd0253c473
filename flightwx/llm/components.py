"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node in columns ``a`` and ``b`` but the smallest.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest node it knows, until every node hangs on its label. Each round is
    stored; only a count and a checksum come to the driver.
    """
    links = links.select("a", "b").where("a <> b").distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(smaller.where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = now
