"""Which tokens of two vocabularies stand for the same text, from an inverted index of linked pairs.

Two tokens are linked where they end at the same byte. Every pair of ids has,
for each block of documents, a compressed bitmap of the documents that link
it, and planes with the binary digits of how often they do so beyond once.
Blocks hold different documents, so a pair's bitmaps unite by adding their
population counts. The pairs' counts then go back to the documents along the
same bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.llm.tables import stored
from flightwx.llm.tokens import byte_coding, default_pieces, default_vocabulary

LINKS = 1 << 20  # in a block of documents, about
DOCUMENTS = 1 << 16  # in a block at most
ONCE = -1  # the plane of all documents that link a pair

_POSTING = "block long, pair long, plane int, dense boolean, bits binary"


class Aligner:
    """Encodes texts with a byte-level and a piece vocabulary and cuts them where tokens of both end."""

    def __init__(self, vocabulary: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.coding, self.pieces = byte_coding(vocabulary), SentencePieceProcessor(model_file=pieces)
        of_byte = lambda k: bytes([int(self.pieces.id_to_piece(k)[3:5], 16)])
        of_piece = lambda k: self.pieces.id_to_piece(k).replace("▁", " ").encode()
        a = [self.coding.decode_single_token_bytes(k) for k in range(self.coding.n_vocab)]
        b = [of_byte(k) if self.pieces.is_byte(k) else of_piece(k) for k in range(self.pieces.get_piece_size())]
        self.bytes = a, b
        self.sizes = tuple(np.array(list(map(len, x))) for x in self.bytes)
        # How ids are written inside a group and at its end.
        self.written = [f"{k}{mark}".encode() for x, marks in zip(self.bytes, (",|", ",;")) for mark in marks for k in range(len(x))]

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both vocabularies, and for each group the places of its last tokens; all empty if either loses bytes."""
        a, b = self.coding.encode_ordinary(" " + text), self.pieces.encode(text)
        whole = (" " + text).encode()
        none = np.zeros(0, np.int64)
        if not text or any(b"".join(map(x.__getitem__, ids)) != whole for x, ids in zip(self.bytes, (a, b))):
            return none, none, none, none
        a, b = np.array(a), np.array(b)
        ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        at = np.zeros((2, len(whole) + 1), bool)
        at[0, ends[0]] = at[1, ends[1]] = True
        return a, b, np.flatnonzero(at[1, ends[0]]), np.flatnonzero(at[0, ends[1]])

    def digest(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """SHA-256 of the groups written as ``a1,a2|b1;a3|b2``; empty without tokens."""
        if not len(a):
            return ""
        n_a, n_b = map(len, self.bytes)
        code_a, code_b = a.copy(), b + 2 * n_a
        code_a[last_a] += n_a
        code_b[last_b] += n_b
        order = np.empty(len(a) + len(b), np.int64)
        before = np.concatenate(([0], last_b[:-1] + 1))
        order[np.arange(len(a)) + np.repeat(before, np.diff(last_a, prepend=-1))] = code_a
        order[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = code_b
        return sha256(b"".join(map(self.written.__getitem__, order.tolist()))[:-1]).hexdigest()


@lru_cache(1)
def aligner(vocabulary: str, pieces: str) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(vocabulary, pieces)


def _binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def postings(pairs: np.ndarray, places: np.ndarray, documents: int) -> Iterator[tuple[np.ndarray, int, bool, pa.Array]]:
    """Pairs, plane, form and bits of a block's links; ``places`` number its documents.

    Of its two forms (places, or a bit for each document) a bitmap takes the smaller.
    """
    different, which = np.unique(pairs, return_inverse=True)
    found, times = np.unique(which.astype(np.int64) << 16 | places, return_counts=True)
    which, places, times = found >> 16, (found & 0xFFFF).astype(np.uint16), times - 1
    for plane in range(ONCE, int(times.max(initial=0)).bit_length()):
        member = np.ones(len(times), bool) if plane == ONCE else (times >> plane & 1).astype(bool)
        pair, first, n = np.unique(which[member], return_index=True, return_counts=True)
        place = places[member]
        dense = 16 * n > documents
        row = np.repeat(np.arange(len(n)), n)
        if not dense.all():
            yield different[pair[~dense]], plane, False, _binaries(place[~dense[row]], 2 * n[~dense])
        if dense.any():
            bits = np.zeros((int(dense.sum()), documents), bool)
            bits[(np.cumsum(dense) - 1)[row[dense[row]]], place[dense[row]]] = True
            bits = np.packbits(bits, axis=1)
            yield different[pair[dense]], plane, True, _binaries(bits, np.full(len(bits), bits.shape[1]))


def _index(docs: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """Rows of documents (with ``place``) and of postings (without), numbered by ``block``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"{_POSTING}, place int, doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string"

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(vocabulary, pieces)
        block, rows, links, ids = TaskContext.get().partitionId() << 32, [], [], []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            n = len(rows)
            columns = dict(zip(("n_a", "n_b", "n_groups", "groups_sha256"), zip(*rows)))
            columns |= {"block": np.full(n, block), "place": np.arange(n, dtype=np.int32), "doc_id": pa.concat_arrays(ids)}
            yield filled(columns, n)
            places = np.repeat(np.arange(n), [len(x) for x in links])
            for pair, plane, dense, bits in postings(np.concatenate(links), places, n):
                m = len(pair)
                yield filled({"block": np.full(m, block), "pair": pair, "plane": np.full(m, plane, np.int32), "dense": np.full(m, dense), "bits": bits}, m)

        def filled(columns: dict, n: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in types], schema=types)

        types = None
        for batch in batches:
            if types is None:
                longs = [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups")]
                posting = [("block", pa.int64()), ("pair", pa.int64()), ("plane", pa.int32()), ("dense", pa.bool_()), ("bits", pa.binary())]
                types = pa.schema([*posting, ("place", pa.int32()), ("doc_id", batch.schema.field("doc_id").type), *longs, ("groups_sha256", pa.string())])
            for i, text in enumerate(batch.column("text")):
                a, b, last_a, last_b = own.align(text.as_py() or "")
                rows.append((len(a), len(b), len(last_a), own.digest(a, b, last_a, last_b)))
                links.append(a[last_a] << 32 | b[last_b])
                ids.append(batch.column("doc_id").slice(i, 1))
                size += len(last_a)
                if size >= LINKS or len(rows) == DOCUMENTS:
                    yield from flush()
                    block, rows, links, ids, size = block + 1, [], [], [], 0
        if rows:
            yield from flush()

    return docs.select("doc_id", "text").mapInArrow(indexed, schema)


def pair_counts(index: DataFrame) -> DataFrame:
    """``pair``, the ``documents`` that link it and their ``links``, from the bitmaps of all blocks."""
    members = F.when(F.col("dense"), F.bitmap_count("bits")).otherwise(F.octet_length("bits") / 2).cast("long")
    once = F.col("plane") == ONCE
    times = F.when(once, members).otherwise(members * F.pow(F.lit(2.0), "plane").cast("long"))
    return index.where("pair IS NOT NULL").groupBy("pair").agg(F.sum(F.when(once, members)).alias("documents"), F.sum(times).alias("links"))


def _returned(key: tuple, docs: pa.Table, scored: pa.Table) -> pa.Table:
    """A block's documents with the sums of their links' scores."""
    place = docs.column("place").to_numpy()
    n_best, count_sum = np.zeros((2, len(place)), np.int64)
    plane, dense, count, best = (scored.column(c).to_numpy() for c in ("plane", "dense", "links", "best"))
    times = np.where(plane == ONCE, 1, 1 << np.maximum(plane, 0).astype(np.int64))
    bits = scored.column("bits")
    for form in (False, True):
        rows = np.flatnonzero(dense == form)
        parts = [x.as_py() for x in bits.take(pa.array(rows))]
        data = np.frombuffer(b"".join(parts), np.uint8)
        if form:
            row, at = np.nonzero(np.unpackbits(data.reshape(len(rows), -(-len(place) // 8)), axis=1)) if len(rows) else (rows, rows)
        else:
            row, at = np.repeat(np.arange(len(rows)), [len(x) // 2 for x in parts]).astype(np.int64), data.view(np.uint16)
        np.add.at(n_best, at, (times * best)[rows][row])
        np.add.at(count_sum, at, (times * count)[rows][row])
    return docs.drop_columns(["block", "place"]).append_column("n_best", pa.array(n_best[place])).append_column("count_sum", pa.array(count_sum[place]))


def align_tokens(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """How well the tokens of two vocabularies agree in every row of ``docs``.

    Returns ``doc_id``, the tokens of either vocabulary ``n_a`` and ``n_b``, the
    groups between common ends and their links (each group has one, since no
    token is empty), ``groups_sha256``, ``n_best`` (links of a pair that is its
    piece's commonest one in all ``docs``, ties included) and ``count_sum``, the
    sum over links of how often their pair is linked in all ``docs``. Null and
    empty texts, and those that a vocabulary can't give back byte by byte, have
    no tokens. Repeated rows and rows without ``doc_id`` count like any other.
    """
    index = stored(_index(docs, vocabulary or default_vocabulary(), pieces or default_pieces()), "index")
    piece = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    counts = stored(pair_counts(index).select("pair", "links", piece.alias("piece")), "pairs")
    most = F.broadcast(counts.groupBy("piece").agg(F.max("links").alias("most")))  # a row for each piece of the vocabulary at most
    scores = counts.join(most, "piece").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    scored = index.where("pair IS NOT NULL").select(F.col("block").alias("of"), "pair", "plane", "dense", "bits").join(scores, "pair")
    rows = index.where("place IS NOT NULL").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long"
    found = rows.groupBy("block").cogroup(scored.groupBy("of")).applyInArrow(_returned, schema)
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
