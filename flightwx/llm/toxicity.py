"""Toxicity of whole texts, learned from texts labelled toxic or not.

Insults are found by a kernel machine over gapped subsequences of letters, so
stretched, hyphenated and spelled-out forms count as well (see
``gapped_kernel`` and ``insults``). A text's score grows with the number of
insults in it. Null and empty texts have no insult and get the lowest score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.llm.gapped_kernel import WIDTH, KernelMachine
from flightwx.llm.insults import learn, pieces, spelled_out
from flightwx.llm.labels import held_out, labelled_sample
from flightwx.llm.words import Slice, text_slices

LEARN_FROM = 3000  # labelled texts
THRESHOLD = 0.5
INSULT_FROM = 0.3  # decision value of an insult


@dataclass
class ToxicityModel:
    machine: KernelMachine | None
    weights: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """A number from 0 to 1 for each text."""
        out = np.zeros(len(column))
        if self.machine is not None:
            for part in text_slices(column):
                counts = count_insults(part, self.machine)
                out[part.first : part.first + len(part)] = 1 / (1 + np.exp(-_features(*counts) @ self.weights))
        return out


def count_insults(part: Slice, machine: KernelMachine) -> tuple[np.ndarray, np.ndarray]:
    """Number of insults and of words in each text; every distinct word is judged once."""
    part = spelled_out(part)
    _, first, at = np.unique(part.hashes, return_index=True, return_inverse=True)
    codes, word = pieces(part.data, part.starts[first], part.ends[first])
    insult = np.bincount(word, machine.decide(codes) > INSULT_FROM, len(first)) > 0
    sums = np.concatenate(([0], np.cumsum(insult[at])))
    return np.diff(sums[part.bounds]), np.diff(part.bounds)


def _features(insults: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(words)), np.minimum(insults, 3), np.log1p(insults) / np.log(3 + words)], 1)


def distinct_words(part: Slice) -> Iterator[np.ndarray]:
    """The letters of each text's distinct words, one text after the other."""
    part = spelled_out(part)
    for a, b in zip(part.bounds, part.bounds[1:]):
        first = a + np.unique(part.hashes[a:b], return_index=True)[1]
        yield np.unique(pieces(part.data, part.starts[first], part.ends[first])[0], axis=0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: int = LEARN_FROM) -> ToxicityModel:
    """Learns from about ``learn_from`` texts with a label in ``labels.toxic``."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = text_slices(batch.column("text"))
            rows = [(words.tobytes(), int(n)) for p in parts for words, n in zip(distinct_words(p), np.diff(p.bounds))]
            columns = [pa.array([x for x, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.int64()), batch.column("label")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), *columns], ["id", "words", "n", "label"])

    sample = labelled_sample(docs, labels, "toxic", learn_from)
    rows = sorted(sample.mapInArrow(digest, "id string, words binary, n long, label boolean").collect())
    codes = [np.frombuffer(r.words, np.uint8).reshape(-1, WIDTH) for r in rows]
    toxic = np.array([r.label for r in rows], bool)
    texts = np.repeat(np.arange(len(rows)), [len(c) for c in codes])
    codes = np.vstack([np.zeros((0, WIDTH), np.uint8), *codes])
    machine = learn(codes, texts, toxic)
    if machine is None:
        return ToxicityModel(None, np.zeros(3))
    insults = np.bincount(texts, machine.decide(codes) > INSULT_FROM, len(rows))
    return ToxicityModel(machine, _logistic(_features(insults, np.array([r.n for r in rows])), toxic))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 at ``threshold`` or more) for every row of ``docs``."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch.column("text"))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", held_out().alias("held_out"))
    return rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text")) < threshold))

    return docs.mapInArrow(clean, docs.schema)
