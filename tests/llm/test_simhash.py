"""SimHash fingerprints and their components against a plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from flightwx.llm.components import components
from flightwx.llm.simhash import fingerprint, near_fingerprints, similar_fingerprints


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], radius: int) -> list[int]:
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if label[j] < label[i] and (x ^ y).bit_count() <= radius:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "A b  c", "a b c d", "É é a b c\x1cd", "x " * 70_000 + "y z"])
def test_fingerprint_counts_the_bits_of_hashed_runs(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("parts", [4, 8])
@pytest.mark.parametrize("radius", [1, 2, 3])
def test_no_link_is_lost_between_tiles(spark, parts, radius):
    random.seed(parts)
    prints = [random.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1, 1, 2**63, 2**63 + 1]
    for p in prints[:40]:  # chains of small changes, so that components span several tiles
        for _ in range(5):
            for _ in range(random.choice([1, 2, 3, 4])):
                p ^= 1 << random.randrange(64)
            prints.append(p)
    prints = sorted(set(prints))
    signed = [p - (p >> 63 << 64) for p in prints]
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), radius, parts)
    found = {r.node: r.label for r in components(links).collect()}
    groups = lambda labels: {frozenset(i for i, x in enumerate(labels) if x == y) for y in labels}
    assert groups([found.get(p, p) for p in signed]) == groups(plain_components(prints, radius))


def test_every_row_gets_the_smallest_id_that_links_lead_to(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [base, base.upper(), base + " more", None, "", "\n", "a b", "A  B", base, "q r s t", base.replace("w7 ", "v7 ")]
    rows = [(k, t, "x") for k, t in enumerate(texts, 5)] + [(5, base, "x"), (None, "alone here", "x"), (None, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = sorted(similar_fingerprints(docs).collect(), key=str)
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    label = plain_components(prints, 2)
    want = []
    for k, (doc_id, _, _) in enumerate(rows):
        ids = [rows[i][0] for i in range(len(rows)) if label[i] == label[k] and rows[i][0] is not None]
        want.append((doc_id, f"{prints[k]:016x}", min(ids, default=None)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_fingerprints(docs).count() == 0


def test_many_equal_texts(spark):
    docs = spark.range(33_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("only "), "id")).otherwise("same text here").alias("text"))
    rows = similar_fingerprints(docs)
    assert rows.where("doc_id % 3 = 0 AND component_id = 0").count() == 11_000
    assert rows.count() == 33_000
