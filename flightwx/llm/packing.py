"""Packing encoded documents into training sequences of fixed length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.llm.cutting_stock import fill
from flightwx.llm.tables import numbered, stored
from flightwx.llm.tokens import default_vocabulary, encoder

GRAINS = (1, 2, 4, 8, 16)  # steps in tokens, in which sizes of pieces may be planned
SIZES = 64  # different ones that are planned for, unless the coarsest steps leave more
END = 0  # id after each document


def pack(docs: DataFrame, length: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies: ``sequence_id`` and ``offset``, for every row of ``docs``.

    A document is its token ids and an end id; a null text is empty, so its one
    id is the end. Longer documents are cut into full sequences and a rest. The
    rests' length histogram is turned into filling patterns, and the rests are
    assigned to the patterns by their rank among rests of the same size. Where
    lengths differ little, as in a corpus of short texts, they are planned
    exactly, else rounded up.
    """
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END], "<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [batch.column("doc_id").type, *[pa.int64()] * 4]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, schema), "pieces")
    grain = _grain([r.length for r in pieces.select("length").distinct().collect()], length)
    pieces = pieces.withColumn("_size", F.ceil(F.col("length") / grain))
    plan = docs.sparkSession.createDataFrame(_plan(pieces, length // grain), "_size long, _from long, _to long, _first long, _nth int")
    rows = numbered(pieces, ["_size"], [F.col("doc_id"), F.col("start"), F.col("ids_crc32")], "_rank")
    rows = rows.join(F.broadcast(plan), "_size").where("_rank >= _from AND _rank < _to")
    rows = rows.withColumn("sequence_id", F.col("_first") + F.col("_rank") - F.col("_from"))
    before = Window.partitionBy("sequence_id").orderBy("_nth").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return rows.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _grain(lengths: list[int], length: int) -> int:
    """The finest step, in which sequences can be divided, that leaves at most ``SIZES`` different sizes, or the coarsest."""
    fitting = [g for g in GRAINS if length % g == 0]
    return next((g for g in fitting if len({-(-n // g) for n in lengths}) <= SIZES), fitting[-1])


def _plan(pieces: DataFrame, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """For each size, which ranks go to which sequences, and as which piece there."""
    histogram = sorted(tuple(r) for r in pieces.groupBy("_size").count().collect())
    sizes = np.array([s for s, _ in histogram], np.int64)
    used, first, rows = np.zeros(len(sizes), np.int64), 0, []
    for pattern, times in fill(sizes, np.array([n for _, n in histogram], np.int64), capacity):
        nth = 0
        for k in np.flatnonzero(pattern):
            for _ in range(int(pattern[k])):
                rows.append((int(sizes[k]), int(used[k]), int(used[k]) + times, first, nth))
                used[k] += times
                nth += 1
        first += times
    return rows
