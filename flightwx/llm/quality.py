"""Text quality learned from labelled texts: a Gaussian kernel on text statistics, by random Fourier features.

Each partition sums up its share of the ridge regression's normal equations;
their total gives the weights. Isotonic regression on texts that took no part
in this turns the raw score into a share of good texts. Null and empty texts
have zero statistics and are scored like any other text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.llm.labels import held_out, labelled_sample
from flightwx.llm.tables import stored
from flightwx.llm.words import Slice, text_slices, windows

LEARN_FROM = 20_000  # labelled texts
THRESHOLD = 0.3
FREQUENCIES = 256
WIDTH = 3.0  # of the Gaussian, in standard deviations of the statistics
RIDGE = 1e-3
STATISTICS = 13

_KINDS = np.zeros((256, 5), bool)  # capitals, digits, punctuation, other signs, accented
_KINDS[65:91, 0] = _KINDS[48:58, 1] = True
_KINDS[[ord(c) for c in ".,;:'\"-?()"], 2] = True
_KINDS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"], 3] = True
_KINDS[192:, 4] = True


def statistics(part: Slice) -> np.ndarray:
    """A row of numbers for each text, all between 0 and about 3."""
    n, size = np.diff(part.bounds), np.diff(part.offsets)
    out = np.zeros((len(part), STATISTICS))
    out[:, 0] = np.log1p(n) / 4
    out[:, 1] = size / np.maximum(n, 1) / 8
    for k in range(5):
        sums = np.concatenate(([0], np.cumsum(_KINDS[part.data, k])))
        out[:, 2 + k] = np.sqrt(np.diff(sums[part.offsets]) / np.maximum(size, 1))
    lines = np.concatenate(([0], np.cumsum(part.data == 10)))
    out[:, 7] = np.log1p(np.diff(lines[part.offsets])) / np.log(3 + n)
    for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:])):
        if b > a:
            words = part.hashes[a:b]
            lengths = (part.ends - part.starts)[a:b]
            out[i, 8] = len(np.unique(words)) / (b - a)
            out[i, 9] = (words[1:] == words[:-1]).sum() / (b - a)
            out[i, 10] = lengths.std() / 4
            threes = windows(words, 3)
            out[i, 11] = 1 - len(np.unique(threes)) / len(threes) if len(threes) else 0
            out[i, 12] = lengths.max() ** 0.25 / 3
    return np.minimum(out, 5)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]  # raw scores and the share of good texts there

    def raw(self, x: np.ndarray) -> np.ndarray:
        return fourier((x - self.mean) / self.scale) @ self.weights

    def score(self, column: pa.Array) -> np.ndarray:
        """A number from 0 to 1 for each text."""
        rows = [statistics(part) for part in text_slices(column)]
        return np.interp(self.raw(np.vstack(rows)), *self.steps) if rows else np.zeros(0)


def fourier(x: np.ndarray) -> np.ndarray:
    """Features whose products come close to the Gaussian kernel of two rows; the frequencies are always the same."""
    rng = np.random.default_rng(11)
    waves, shifts = rng.normal(0, 1 / WIDTH, (STATISTICS, FREQUENCIES)), rng.uniform(0, 2 * np.pi, FREQUENCIES)
    return np.hstack([np.sqrt(2 / FREQUENCIES) * np.cos(x @ waves + shifts), np.ones((len(x), 1))])


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to ``y``, as points to interpolate; rows with equal ``x`` are one step."""
    at, where = np.unique(x, return_inverse=True)
    blocks: list[list[float]] = []
    for k, (total, n) in enumerate(zip(np.bincount(where, y), np.bincount(where))):
        blocks.append([total, n, at[k], at[k]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2], last[3]]
    points = [(b[k], b[0] / b[1]) for b in blocks for k in (2, 3)]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: int = LEARN_FROM) -> QualityModel:
    """Learns from about ``learn_from`` texts with a label in ``labels.quality``; without labels every text scores 1."""

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.vstack([np.zeros((0, STATISTICS)), *(statistics(p) for p in text_slices(batch.column("text")))])
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("fit"), pa.array(list(x), pa.list_(pa.float64()))], ["label", "fit", "x"])

    sample = labelled_sample(docs, labels, "quality", learn_from)
    sample = sample.withColumn("fit", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) > 0)
    rows = stored(sample.mapInArrow(measured, "label boolean, fit boolean, x array<double>"), "statistics")
    about = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *(f(F.col("x")[k]).alias(f"{name}{k}") for k in range(STATISTICS) for name, f in (("mean", F.avg), ("scale", F.stddev_pop))),
    ).first()
    if not about["n"]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FREQUENCIES + 1), (np.zeros(1), np.ones(1)))
    mean = np.array([about[f"mean{k}"] for k in range(STATISTICS)])
    scale = np.array([about[f"scale{k}"] + 0.02 for k in range(STATISTICS)])

    def equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FREQUENCIES + 1, FREQUENCIES + 2))
        for batch in batches:
            x = fourier((np.array(batch.column("x").to_pylist()).reshape(-1, STATISTICS) - mean) / scale)
            total += x.T @ np.hstack([x, batch.column("label").to_numpy(zero_copy_only=False).astype(float)[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = rows.where("fit").repartition(8).mapInArrow(equations, "total binary").collect()
    total = sum(np.frombuffer(p.total).reshape(FREQUENCIES + 1, -1) for p in parts)
    n = max(total[-1, -2], 1)
    weights = np.linalg.solve(total[:, :-1] / n + RIDGE * np.eye(len(total)), total[:, -1] / n)
    model = QualityModel(mean, scale, weights, (np.zeros(1), np.ones(1)))
    rest = rows.where("NOT fit").select("label", "x").collect()
    if rest:
        model.steps = isotonic(model.raw(np.array([r.x for r in rest])), np.array([r.label for r in rest], float))
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 at ``threshold`` or more) for every row of ``docs``."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch.column("text"))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", held_out().alias("held_out"))
    return rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double, predicted int")


def with_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``threshold`` or more."""

    def good(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text")) >= threshold))

    return docs.mapInArrow(good, docs.schema)
