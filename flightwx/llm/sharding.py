"""Dealing documents into shards of nearly equal size, equal texts together.

Equal texts form a group that is never split. Groups are put in one order: the
few that are large by themselves first, by size, then the rest by hash, bound
together in a fixed number of hash ranges. The order is cut into consecutive
shards by the smallest capacity that is enough, found by binary search. So the
driver sees a bounded number of sizes, however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.llm.tables import numbered, stored

RANGE_BITS = 14
LARGE = 64  # a group above one part in so many of a shard stands alone


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of ``sizes``, in order, such that the fullest shard is as small as can be.

    Leading sizes above the even share of what is left get a shard each.
    """
    alone = 0
    rest = sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    sums = [0, *accumulate(sizes[alone:])]
    last = len(sums) - 1

    def fits(at: int, count: int, capacity: int) -> bool:
        for _ in range(count):
            at = bisect_right(sums, sums[at] + capacity) - 1
        return at == last

    low, high = 0, sums[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(0, shards - alone, middle) else (middle + 1, high)
    out, at = list(range(alone)), 0
    for shard in range(alone, shards):
        left = shards - shard - 1
        full = bisect_right(sums, sums[at] + low) - 1
        even = min(full, bisect_right(sums, sums[at] + (sums[-1] - sums[at]) // (left + 1)))
        end = even if fits(even, left, low) else full
        out += [shard] * (end - at)
        at = end
    return out


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` for every row of ``docs``.

    ``size`` is the text's bytes in UTF-8 plus one; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0. This law (``bytes``) balances
    sizes, so ``grown_shard`` is null. With fewer groups than shards, some
    shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    rows = stored(rows, "sizes")
    groups = rows.groupBy("_text").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * (shards * LARGE) > total
    part = F.shiftright("_text", 64 - RANGE_BITS)
    atoms = groups.groupBy(F.when(large, F.col("_text")).alias("text"), F.when(~large, part).alias("part")).agg(F.sum("size").alias("size")).collect()
    atoms.sort(key=lambda a: (a.part is not None, -a.size if a.part is None else a.part, a.text or 0))
    placed = list(zip(atoms, smallest_cuts([a.size for a in atoms], shards)))
    alone = [(a.text, shard) for a, shard in placed if a.part is None]
    starts: dict[int, int] = {}
    for a, shard in placed:
        if a.part is not None:
            starts.setdefault(shard, a.part)
    found: Column = F.lit(min(starts, default=0))
    for shard, first in sorted(starts.items()):
        found = F.when(part >= first, F.lit(shard)).otherwise(found)
    own = docs.sparkSession.createDataFrame(alone, "_text long, _own int")
    rows = rows.join(F.broadcast(own), "_text", "left").withColumn("shard", F.coalesce("_own", found))
    rows = numbered(rows, ["shard"], [F.col("doc_id"), F.col("_text")], "slot")
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
