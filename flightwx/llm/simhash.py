"""Near-duplicate documents by SimHash: fingerprints that differ in few bits, compared exactly, tile against tile.

A tile holds fingerprints whose parts have the same population counts. Two
fingerprints differ in at least as many bits as the counts of their parts do
together, so a tile meets only those tiles whose counts lie within the radius.
Within such a pair every fingerprint is compared with every other one by
exclusive-or and bit count. No link is lost at any number of parts; more parts
make smaller tiles and more pairs of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flightwx.llm.components import components
from flightwx.llm.tables import broadcast_ids, join_by_class, stored

SEED = 42
TILE = 1024  # fingerprints, about
FINE_FROM = 1 << 24  # different fingerprints, from which smaller tiles cost less than longer comparisons
_HASHES = 1 << 16  # unpacked to bits at a time


def fingerprint(text: bytes, width: int = 3) -> int:
    """The 64 bits that are set in more than half of the text's hashed runs of ``width`` words.

    A to Z count as a to z. A text with fewer words is one run; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    runs = max(1, len(words) - width + 1)
    starts, ends = (ends - sizes)[:runs].tolist(), ends[-runs:].tolist()
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, runs)
    ones = np.zeros(64, np.int64)
    for k in range(0, runs, _HASHES):
        ones += np.unpackbits(hashes[k : k + _HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view(np.uint64)[0])


def _fingerprints(docs: DataFrame, width: int) -> DataFrame:
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", width) for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def _steps(parts: int, radius: int, base: int) -> list[int]:
    """From a tile's key to the keys of all tiles within the radius, each pair of tiles from one side only."""
    found = {0}
    for places in combinations_with_replacement(range(parts), radius):
        for signs in product((-1, 0, 1), repeat=radius):
            found.add(sum(s * base**p for s, p in zip(signs, places)))
    return sorted(k for k in found if k >= 0)


def _tiles(prints: DataFrame, parts: int, base: int) -> DataFrame:
    """``key`` (the parts' population counts as digits), ``block`` and the tile's fingerprints."""
    width = 64 // parts
    count = lambda i: F.bit_count(F.shiftrightunsigned("print", i * width).bitwiseAND(F.lit((1 << width) - 1))).cast("long")
    keyed = prints.select("print", sum((count(i) * base**i for i in range(1, parts)), count(0)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("blocks"))
    dealt = keyed.join(broadcast_ids(sizes), "key").withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")))
    return dealt.groupBy("key", "block").agg(F.collect_list("print").alias("prints"), F.first("blocks").alias("blocks"))


def _joined(one: np.ndarray, other: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within the radius, at most one for each fingerprint."""
    i, j = np.nonzero(np.bitwise_count(one[:, None] ^ other) <= radius)
    values = np.concatenate([one, other])
    order = np.unique(values, return_inverse=True)[1]  # the same fingerprint on both sides is one node
    i, j = order[i], order[j + len(one)]
    label, before = np.arange(len(values)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
    values = np.unique(values)
    moved = np.flatnonzero(label[: len(values)] != np.arange(len(values)))
    return values[moved], values[label[moved]]


def near_fingerprints(prints: DataFrame, radius: int = 2, parts: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``print`` (unique longs) at ``radius`` or fewer differing bits."""
    parts = parts or (4 if prints.count() < FINE_FROM else 8)
    base = 64 // parts + 1 + 2 * radius  # room for a step below 0 or above the width in each digit
    tiles = stored(_tiles(prints, parts, base), "tiles")
    blocks = tiles.select(F.col("key").alias("to"), "blocks").distinct()
    steps = F.explode(F.array(*(F.lit(k).cast("long") for k in _steps(parts, radius, base))))
    asked = tiles.select("key", "block", "prints", steps.alias("step")).withColumn("to", F.col("key") + F.col("step"))
    asked = asked.join(broadcast_ids(blocks), "to").select("step", "block", "prints", "to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("to_block"))
    asked = asked.where("step > 0 OR block <= to_block").drop("step", "block")
    others = tiles.select(F.col("key").alias("to"), F.col("block").alias("to_block"), F.col("prints").alias("others"))

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64),) * 2]
            for one, other in zip(batch.column("prints"), batch.column("others")):
                one, other = (x.values.to_numpy().view(np.uint64) for x in (one, other))
                found.append(_joined(one, other, radius))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return asked.join(others, ["to", "to_block"]).select("prints", "others").mapInArrow(compared, "a long, b long")


def similar_fingerprints(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in ``radius`` or fewer bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Null and
    wordless texts have fingerprint 0 and link like any other. Repeated rows
    are returned as often as they come. Rows without ``doc_id`` take part but
    lend no id; a component of such rows alone has none.
    """
    found = stored(_fingerprints(docs, width), "fingerprints")
    prints = stored(found.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "different")
    labels = components(stored(near_fingerprints(prints.select("print"), radius), "near"))
    labels = labels.union(labels.select("label", "label").distinct()).withColumnRenamed("node", "print")
    known = stored(prints.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print")), "classes")
    smallest = known.groupBy("label").agg(F.min("first").alias("component_id"))
    classes = known.join(smallest, "label").select("print", "component_id", "n")
    rows = join_by_class(found, stored(classes, "components"), "print")
    return rows.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
