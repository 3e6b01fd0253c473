"""Token ids of whole texts, by a public byte-level vocabulary."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from functools import lru_cache

# How a text is split before its pieces are encoded.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(2)
def byte_coding(path: str):
    """The byte-level vocabulary in ``path`` (.json) as a tiktoken encoding.

    The ids are those the file's own library gives; tiktoken finds them about
    five times as fast.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): k for token, k in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encoder(path: str) -> Callable[[str], list[int]]:
    """Encodes one text with the vocabulary in ``path``, without adding special tokens."""
    coding = byte_coding(path)
    return lambda text: coding.encode(text, allowed_special="all")
