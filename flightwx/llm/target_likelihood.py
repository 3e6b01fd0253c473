"""Rules for damaged texts, and a likelihood ratio between trusted texts and the whole corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.llm.labels import held_out
from flightwx.llm.tables import broadcast_ids, stored
from flightwx.llm.words import Slice, text_slices, windows

BLOCK = 1 << 16  # buckets that are counted together
BYTES = 16  # of text for each bucket, so that few words and pairs share one
VOCABULARY = 1 << 23  # words and pairs with a ratio of their own at most: those that make up so large a share of the corpus
GRAMS = 1 << 23  # words and pairs that a task sums up at a time
DOUBT = 5  # occurrences at the corpus's average that are added to each bucket's, since a rare word says little
KEEP_FROM = -0.5  # mean log-likelihood ratio of a word or pair of words

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _grams(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of a text's words and pairs of words."""
    return (np.concatenate([hashes, windows(hashes, 2)]) % np.uint64(buckets)).astype(np.int64)


def _summed(grams: list[np.ndarray], blocks: int) -> pa.RecordBatch:
    """A row for each block: places in it and how often they occur; those of trusted texts come ``blocks`` later."""
    found, n = np.unique(np.concatenate(grams), return_counts=True)
    block, first = np.unique(found // BLOCK, return_index=True)
    cut = lambda x: pa.array([part.tobytes() for part in np.split(x, first[1:])], pa.binary())
    total = np.add.reduceat(n, first)
    return pa.RecordBatch.from_arrays([pa.array(block % blocks), pa.array(block >= blocks), pa.array(total), cut((found % BLOCK).astype(np.uint16)), cut(n.astype(np.uint32))], ["block", "trusted", "total", "at", "n"])


class Ratios:
    """Log-likelihood ratios of frequent buckets, in their order, and the one that all rare ones share."""

    def __init__(self, buckets: int, frequent: np.ndarray, ratios: np.ndarray, rare: float):
        self.buckets, self.frequent, self.ratios, self.rare = buckets, frequent, ratios, rare

    def means(self, part: Slice) -> np.ndarray:
        """The mean ratio of each text's words and pairs; 0 without words."""
        grams = [_grams(part.hashes[a:b], self.buckets) for a, b in zip(part.bounds, part.bounds[1:])]
        sizes = np.array(list(map(len, grams)))
        found = np.concatenate(grams)
        values = np.full(len(found), self.rare)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, found), len(self.frequent) - 1)
            own = self.frequent[at] == found
            values[own] = self.ratios[at[own]]
        sums = np.diff(np.concatenate(([0.0], np.cumsum(values)))[np.concatenate(([0], np.cumsum(sizes)))])
        return sums / np.maximum(sizes, 1)


def _ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> Ratios:
    """How much likelier words and pairs are in trusted texts than in the corpus; all 0 without trusted texts."""
    blocks = buckets // BLOCK

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, size = [], 0
        for batch in batches:
            target = batch.column("target").to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column("text"), lower=False):
                for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:])):
                    if b > a:
                        grams.append(_grams(part.hashes[a:b], buckets) + buckets * int(target[part.first + i]))
                        size += len(grams[-1])
                if size >= GRAMS:
                    yield _summed(grams, blocks)
                    grams, size = [], 0
        if grams:
            yield _summed(grams, blocks)

    marked = docs.select("doc_id", "text").join(broadcast_ids(trusted).withColumn("target", F.lit(True)), "doc_id", "left")
    rows = marked.select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = stored(rows.mapInArrow(counted, "block long, trusted boolean, total long, at binary, n binary"), "counts")
    target, corpus = counts.agg(F.sum(F.when(F.col("trusted"), F.col("total"))), F.sum("total")).first()
    if not target:
        return Ratios(buckets, np.zeros(0, np.int64), np.zeros(0, np.float16), 0.0)
    usual = target / corpus
    often = max(DOUBT, -(-corpus // VOCABULARY))

    def ratio(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
        return np.log((target + DOUBT * usual) / (corpus + DOUBT) / usual)

    def compared(table: pa.Table) -> pa.Table:
        total = np.zeros((2, BLOCK), np.int64)
        for trusted, at, n in zip(*(table.column(c).to_pylist() for c in ("trusted", "at", "n"))):
            total[int(trusted), np.frombuffer(at, np.uint16)] += np.frombuffer(n, np.uint32)
        target, corpus = total[1], total.sum(0)
        at = np.flatnonzero(corpus >= often)
        rare = [pa.array([x[corpus < often].sum()]) for x in (target, corpus)]
        own = [pa.array([x.tobytes()], pa.binary()) for x in (at.astype(np.uint16), ratio(target[at], corpus[at]).astype(np.float16))]
        return pa.Table.from_arrays([table.column("block").slice(0, 1), *own, *rare], ["block", "at", "ratios", "rare_target", "rare_corpus"])

    known = stored(counts.groupBy("block").applyInArrow(compared, "block long, at binary, ratios binary, rare_target long, rare_corpus long"), "ratios")
    rare = ratio(*map(np.float64, known.agg(F.sum("rare_target"), F.sum("rare_corpus")).first()))
    frequent, ratios = [np.zeros(0, np.int64)], [np.zeros(0, np.float16)]
    for r in known.where("octet_length(at) > 0").select("block", "at", "ratios").orderBy("block").toLocalIterator():
        frequent.append(r.block * BLOCK + np.frombuffer(r.at, np.uint16).astype(np.int64))
        ratios.append(np.frombuffer(r.ratios, np.float16))
    return Ratios(buckets, np.concatenate(frequent), np.concatenate(ratios), float(rare))


def base_counts(part: Slice) -> np.ndarray:
    """For each text: words, code points in them, symbols, repeated lines, words in repeated runs of three."""
    out = np.zeros((len(part), 5), np.int64)
    out[:, 0] = np.diff(part.bounds)
    letters = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
    in_words = np.concatenate(([0], np.cumsum(letters[part.ends] - letters[part.starts])))
    out[:, 1] = np.diff(in_words[part.bounds])
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[part.data])))
    out[:, 2] = np.diff(symbols[part.offsets])
    for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:])):
        lines = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().split(b"\n")
        if len(lines) > 1:
            lines = [x for x in lines if x.strip(b" \t\n\v\f\r")]
            out[i, 3] = len(lines) - len(set(lines))
        if b - a >= 4:
            _, at, n = np.unique(windows(part.hashes[a:b], 3), return_inverse=True, return_counts=True)
            again = np.zeros(b - a, bool)
            for k in range(3):
                again[k : b - a - 2 + k] |= n[at] > 1
            out[i, 4] = again.sum()
    return out


def judge_texts(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed``, ``kept`` and ``ratio`` for every row of ``docs``.

    Texts under 50 words, and those with over half of their words in repeated
    runs of three, fail the base rules. The others are kept if their words and
    pairs of words are, on average, not much less likely in trusted texts
    (``labels.quality`` 1, without the held-out fold) than in the corpus:
    ``ratio`` is ``keep_from`` or more. Both are counted in full, in buckets
    whose number grows with the corpus. Words and pairs that are too rare to
    tell are counted together and share one ratio, so at most ``VOCABULARY``
    ratios are sent to the tasks. Null texts have no words. Without labels
    ``ratio`` is 0.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BLOCK, 1 << (size // BYTES).bit_length())
    trusted = labels.where((F.col("quality") > 0) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id").distinct()
    sent = docs.sparkSession.sparkContext.broadcast(_ratios(docs, trusted, buckets))

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), lower=False):
                n = base_counts(part)
                failed = (n[:, 0] < 50) | (100 * n[:, 4] > 50 * n[:, 0])
                ratio = sent.value.means(part)
                columns = [batch.column("doc_id").slice(part.first, len(part)), *(pa.array(c) for c in n.T.copy()), pa.array(failed), pa.array(~failed & (ratio >= keep_from)), pa.array(ratio)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names[1:6]) + ", base_failed boolean, kept boolean, ratio double"
    return docs.select("doc_id", "text").mapInArrow(judged, schema)
