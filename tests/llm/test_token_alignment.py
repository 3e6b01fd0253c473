"""Token alignment against a plain restatement that keeps every link in a list."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightwx.llm import token_alignment
from flightwx.llm.token_alignment import ONCE, align_tokens, postings
from flightwx.llm.tokens import byte_coding, default_pieces, default_vocabulary


def plain(texts: list[str | None]) -> list[tuple]:
    coding = Tokenizer.from_file(default_vocabulary())
    coding.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=default_pieces())
    spelled = byte_coding(default_vocabulary()).decode_single_token_bytes
    of_piece = lambda k: bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        a, b = (coding.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(map(spelled, a)) != whole or b"".join(map(of_piece, b)) != whole:
            a, b = [], []
        groups, left, right, open_a, open_b = [], list(a), list(b), b"", b""
        group = ([], [])
        while left or right:
            if len(open_a) <= len(open_b) and left and not (open_a == open_b and group[0]):
                group[0].append(left.pop(0))
                open_a += spelled(group[0][-1])
            else:
                group[1].append(right.pop(0))
                open_b += of_piece(group[1][-1])
            if open_a == open_b:
                groups.append(group)
                group = ([], [])
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        line = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a), len(b), len(groups), links, sha256(line.encode()).hexdigest() if a else ""))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(a, b, g, len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), d) for a, b, g, x, d in rows]


def test_every_text_has_the_links_of_a_plain_walk(spark):
    random.seed(3)
    words = "the quick brown fox's naïve été 123 4567 ... <s> <|endoftext|> ▁ unbelievably don't \n\n  x​ 漢字 🦊 ﬁ \x00 <0x41>".split(" ")
    texts = [None, "", " ", "a", "Hello world", "Hello world", "tab\there", "▁", "nórmal"]
    texts += [" ".join(random.choices(words, k=random.randrange(1, 60))) for _ in range(200)] + ["word " * 30_000]
    docs = spark.createDataFrame([(k if k % 7 else None, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, pair long")
    got = align_tokens(docs).collect()
    want = [(k if k % 7 else None, *row) for k, row in enumerate(plain(texts))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bitmaps_give_back_how_often_each_document_links_a_pair():
    random.seed(5)
    links = [(random.choice([3, 3, 3, 5, 1 << 40, *range(100, 400)]), random.randrange(50)) for _ in range(5000)]
    pairs, places = map(np.array, zip(*links))
    back = Counter()
    forms = set()
    for pair, plane, dense, bits in postings(pairs, places, 50):
        forms.add(dense)
        for p, x in zip(pair, bits):
            x = np.frombuffer(x.as_py(), np.uint8)
            for place in np.flatnonzero(np.unpackbits(x)) if dense else x.view(np.uint16):
                back[int(p), int(place)] += 1 if plane == ONCE else 1 << plane
    assert back == Counter(links)
    assert forms == {False, True}


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    texts = [f"{'one two ' * (k % 5)}three {k % 3}" for k in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    whole = sorted(align_tokens(docs).collect())
    monkeypatch.setattr(token_alignment, "_index", _small_blocks(token_alignment._index))
    assert sorted(align_tokens(docs).collect()) == whole


def _small_blocks(index):
    """The same index from one document to a partition, so that each is a block of its own."""
    return lambda docs, *paths: index(docs.repartition(100, "doc_id"), *paths)
