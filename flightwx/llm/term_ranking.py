"""The best documents for every item of a query set, by terms that items share.

Items have many terms in common. Terms that occur in the same items are one
node; then nodes that several items share are joined pair by pair, so that a
document's partial sums are worked out once and every item adds up a few of
them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.llm.tables import stored

ITEM_BYTES = 200_000  # text of the items that are ranked in one pass, about
CELLS = 1 << 21  # partial sums held at a time
_AGAIN = 2000  # candidates of an item from which only the best are kept

# A to Z in lower case; other ASCII characters than letters and digits part terms.
_TERM = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM).split()


@dataclass
class SharedSums:
    """Partial sums over terms: ``leaf`` is each term's node, ``levels`` add two nodes each, ``tops`` lead to the items."""

    leaf: np.ndarray
    nodes: int
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # new node, and the two that it adds up
    tops: np.ndarray  # nodes of all items, one item after the other
    starts: np.ndarray  # each item's first place in tops

    def items(self, sums: np.ndarray) -> np.ndarray:
        """Every item's row of sums; ``sums`` has one for each node, of which the leaves are filled."""
        for new, one, other in self.levels:
            sums[new] = sums[one] + sums[other]
        return np.add.reduceat(sums[self.tops], self.starts, axis=0)


def share_sums(items: list[list[int]], n_terms: int) -> SharedSums:
    """Nodes for ``items``, lists of different terms; every item has one at least, every term an item."""
    member = np.zeros((n_terms, len(items)), bool)
    for k, item in enumerate(items):
        member[item, k] = True
    member, leaf = np.unique(member, axis=0, return_inverse=True)
    ids, nodes, levels = np.arange(len(member)), len(member), []
    while True:
        # Of the pairs that two items or more share, the most shared first, each node once.
        shared = np.triu(member.astype(np.float32) @ member.T.astype(np.float32), 1)
        one, other = np.nonzero(shared >= 2)
        order = np.argsort(-shared[one, other], kind="stable")
        taken, pairs = np.zeros(len(member), bool), []
        for i, j in zip(one[order].tolist(), other[order].tolist()):
            if not (taken[i] or taken[j]):
                taken[i] = taken[j] = True
                pairs.append((i, j))
        if not pairs:
            break
        i, j = np.array(pairs).T
        both = member[i] & member[j]
        new = np.arange(nodes, nodes + len(i))
        levels.append((new, ids[i], ids[j]))
        member[i] &= ~both
        member[j] &= ~both
        member, ids, nodes = np.concatenate([member, both]), np.concatenate([ids, new]), nodes + len(i)
        ids, member = ids[member.any(axis=1)], member[member.any(axis=1)]
    item, top = np.nonzero(member.T)
    return SharedSums(leaf, nodes, levels, ids[top], np.searchsorted(item, np.arange(len(items))))


def _occurrences(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every document's number of terms, and which of ``vocabulary`` it has how often."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.get
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words = terms(text.as_py() or b"")
                term, n = np.unique(np.array([k for k in map(known, words) if k is not None], np.int32), return_counts=True)
                sizes.append(len(words))
                found.append(term)
                times.append(n)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, size long, terms array<int>, times array<long>")


class _Best:
    """The highest scores of each item so far; of equal ones those of smaller ids."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.found = [[] for _ in range(items)]
        self.sizes = np.zeros(items, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        hit = scores >= self.least[:, None]
        for k in np.flatnonzero(hit.any(axis=1)):
            self.found[k].append((scores[k, hit[k]], ids[hit[k]]))
            self.sizes[k] += len(self.found[k][-1][0])
            if self.sizes[k] > _AGAIN:
                self.keep(k)

    def keep(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores, ids = map(np.concatenate, zip(*self.found[k]))
        order = np.lexsort((ids, -scores))[: self.top]
        self.found[k], self.sizes[k] = [(scores[order], ids[order])], len(order)
        if len(order) == self.top:
            self.least[k] = scores[order[-1]]
        return self.found[k][0]


def _ranked(found: DataFrame, shared: SharedSums, names: list[int], documents: int, length: int, often: dict[int, int], top: int) -> DataFrame:
    """Each task's best documents for every item."""
    weight = np.zeros(len(shared.leaf), np.int64)
    for term, n in often.items():
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    step = max(1, CELLS // (shared.nodes + len(shared.tops)))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(names), top)
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                size = 100 - 50 + 50 * batch.column("size").to_numpy() * documents // length
                row = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
                term, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
                sums = np.zeros((shared.nodes, len(batch)), np.int64)
                np.add.at(sums, (shared.leaf[term], row), weight[term] * (1_000_000_000 * times // (1000 * times + 20 * size[row])))
                best.add(shared.items(sums), batch.column("doc_id").to_numpy())
        for k, name in enumerate(names):
            if best.found[k]:
                scores, ids = best.keep(k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), name)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return found.where("doc_id IS NOT NULL").mapInArrow(scored, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``top`` best documents with a score above 0.

    Terms are runs of ASCII letters, digits and all other characters beyond
    ASCII, A to Z in lower case. A rare term weighs more, and each further
    occurrence adds less, the less the longer the document. Equal scores rank
    by ``doc_id``. Items given twice under one ``item_id`` are one item with
    the terms of both; null and wordless items have no rows, nor have items
    without id. Rows of ``docs`` without ``doc_id`` count in the corpus's
    figures but can't be named, so they aren't ranked; repeated rows each are.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    ranked = []
    for k in range(passes):
        own: dict[int, set[bytes]] = {}
        for item in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect():
            own.setdefault(item.item_id, set()).update(terms(item.text.encode()))
        own = {name: words for name, words in own.items() if words}
        if not own:
            continue
        vocabulary = {w: i for i, w in enumerate(sorted(set().union(*own.values())))}
        found = stored(_occurrences(docs, vocabulary), "occurrences")
        documents, length = found.where("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
        if not documents:
            continue
        often = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        shared = share_sums([[vocabulary[w] for w in words] for words in own.values()], len(vocabulary))
        ranked.append(stored(_ranked(found, shared, list(own), documents, length, often, top), "ranked"))
    if not ranked:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = ranked[0]
    for more in ranked[1:]:
        rows = rows.union(more)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
