"""Ranked search against a plain score of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from flightwx.llm import term_ranking
from flightwx.llm.term_ranking import rank_documents, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs: list[tuple], items: dict[int, str], top: int) -> list[tuple]:
    counts = [(d, Counter(plain_terms(t))) for d, t in docs]
    full = [c for _, c in counts if c]
    total = sum(c.total() for c in full)
    often = Counter(w for c in full for w in c)
    rows = []
    for name, text in items.items():
        scores = []
        for d, c in counts:
            m = 100 - 50 + 50 * c.total() * len(full) // total
            score = sum(math.floor(1000 * math.log((2 * len(full) + 2) / (2 * often[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(plain_terms(text)) if c[w])
            if score > 0 and d is not None:
                scores.append((-score, d))
        rows += [(name, k, d, -s) for k, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return rows


def test_every_item_gets_its_best_documents(spark, monkeypatch):
    random.seed(2)
    words = [f"w{k}" for k in range(60)] + ["Été", "naïve", "3.5", "a-b", "X_y", "漢字", "don't", "\x1c", "É"]
    text = lambda n: " ".join(random.choices(words, k=n))
    docs = [(k, text(random.randrange(1, 40))) for k in range(400)]
    docs += [(400, None), (401, ""), (402, "..."), (403, "w1 " * 50_000), (None, "w1 w2"), (404, docs[7][1]), (7, docs[7][1])]
    items = {k: text(random.randrange(1, 25)) for k in range(30)} | {30: "W1", 31: "unheard", 32: "w1 w2 w3"}
    rows = [(k, t, 0) for k, t in items.items() if k < 32] + [(32, "w1 w2", 0), (32, "w3 w1", 0), (33, None, 0), (34, "?", 0), (None, "w1", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    queries = spark.createDataFrame(rows, "item_id long, text string, score int")
    want = sorted(plain_ranking(docs, items, 50))
    assert sorted(map(tuple, rank_documents(table, queries).collect())) == want
    monkeypatch.setattr(term_ranking, "ITEM_BYTES", 700)  # several passes
    monkeypatch.setattr(term_ranking, "CELLS", 2000)
    assert sorted(map(tuple, rank_documents(table, queries).collect())) == want


def test_shared_sums_equal_each_items_own_sum():
    random.seed(1)
    common = [random.sample(range(90), 12) for _ in range(4)]
    items = [sorted({*random.choice(common), *random.choice(common), *random.sample(range(90), 5)}) for _ in range(40)] + [list(range(90))]
    shared = share_sums(items, 90)
    values = np.random.default_rng(0).integers(0, 10**12, (90, 3))
    sums = np.zeros((shared.nodes, 3), np.int64)
    np.add.at(sums, shared.leaf, values)
    assert (shared.items(sums) == np.array([values[i].sum(0) for i in items])).all()
    assert len(shared.tops) + len(np.concatenate([new for new, _, _ in shared.levels])) < sum(map(len, items)) / 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a")], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert rank_documents(none, item).count() == 0
    assert rank_documents(some, item.limit(0)).count() == 0
