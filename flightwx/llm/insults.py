"""Learning which words make a text toxic, from texts that are only labelled as a whole.

Every sentence of a clean text is clean, while a toxic text has some sentence
with an insult in it. Runs of four letters and beginnings of words that appear in
far more toxic than clean texts point at a first guess; a kernel machine is then fitted on the
guessed words against words of clean texts, picks the words again, and so on.
"""

from __future__ import annotations

import numpy as np

from flightwx.llm.gapped_kernel import WIDTH, KernelMachine, fit, letter_classes
from flightwx.llm.words import Slice

_CLASSES = letter_classes()
ROUNDS = 4
USUAL = 0.25  # how often clean texts may use an insult, as a part of how often toxic texts do
GUESS_FROM = 0.3  # a lower end below this is chance
WITNESSES = 4  # suspected words of a toxic text
LANDMARKS = 256
CLEAN_WORDS = 16_000


def spelled_out(part: Slice) -> Slice:
    """``part`` with runs of single ASCII characters between spaces, as in ``i d i o t``, joined to one word."""
    single = part.ends - part.starts == 1
    inner = np.zeros(len(single), bool)
    inner[part.bounds[:-1][part.bounds[:-1] < len(single)]] = True  # a text's first word never joins the one before
    joins = np.zeros(len(single), bool)
    joins[1:] = single[1:] & single[:-1] & (part.starts[1:] - part.ends[:-1] == 1) & ~inner[1:]
    if not joins.any():
        return part
    kept = np.flatnonzero(~joins)
    last = np.append(kept[1:], len(joins)) - 1
    hashes = part.hashes[kept].copy()
    grown = last > kept
    hashes[grown] = np.add.reduceat(part.hashes * np.arange(1, len(joins) + 1, dtype=np.uint64), kept)[grown]
    return Slice(part.first, part.data, part.offsets, part.starts[kept], part.ends[last], np.searchsorted(kept, part.bounds), hashes)


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of words, ``WIDTH`` at a time, and which word each row comes from.

    A longer word gives overlapping rows, so no part of it is left out.
    """
    step = WIDTH // 2
    more = np.maximum(0, -(-(ends - starts - WIDTH) // step)) + 1
    word = np.repeat(np.arange(len(starts)), more)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(more) - more, more)
    at = (starts[word] + nth * step)[:, None] + np.arange(WIDTH)
    codes = np.where(at < ends[word][:, None], _CLASSES[data[np.minimum(at, len(data) - 1)]], 0)
    return packed(codes.astype(np.uint8)), word


def packed(codes: np.ndarray) -> np.ndarray:
    """Letters moved left over spaces, and over signs at the end of a word such as commas."""
    tail = np.cumsum((_is_letter[codes])[:, ::-1], 1)[:, ::-1] > 0
    codes = np.where(tail, codes, 0)
    order = np.argsort(codes == 0, axis=1, kind="stable")
    return np.take_along_axis(codes, order, 1)


_is_letter = np.zeros(64, bool)
_is_letter[1:29] = True
_is_letter[32:] = True


def _runs(codes: np.ndarray) -> np.ndarray:
    """Ids of each word's runs of four letters, the first of them also as the beginning of a word; 0 where there is none."""
    c = codes.astype(np.int64)
    runs = ((c[:, :-3] * 64 + c[:, 1:-2]) * 64 + c[:, 2:-1]) * 64 + c[:, 3:]
    runs = np.where(c[:, 3:] > 0, runs, 0)
    return np.hstack([runs, np.where(runs[:, :1] > 0, runs[:, :1] + 64**4, 0)])


def learn(codes: np.ndarray, texts: np.ndarray, toxic: np.ndarray, seed: int = 7) -> KernelMachine | None:
    """A machine that tells insults from other words.

    ``codes`` holds the distinct words of each text, ``texts`` the text of each
    row and ``toxic`` the label of each text. None if either label is missing.
    """
    if not toxic.any() or toxic.all():
        return None
    words, of = np.unique(np.ascontiguousarray(codes).view(f"V{WIDTH}").ravel(), return_inverse=True)
    words = words.view(np.uint8).reshape(-1, WIDTH)
    in_toxic = np.bincount(of, toxic[texts], len(words))
    in_clean = np.bincount(of, ~toxic[texts], len(words))
    # A word that clean texts use about as often is no insult, whatever it looks like.
    usual = in_clean / (~toxic).sum() > USUAL * in_toxic / toxic.sum()
    scores = _first_guess(words, in_toxic, in_clean, toxic.mean())
    suspects = np.flatnonzero(toxic[texts])
    of, texts = of[suspects], texts[suspects]

    rng = np.random.default_rng(seed)
    clean = np.flatnonzero(in_clean)
    common = clean[np.argsort(-in_clean[clean], kind="stable")[: CLEAN_WORDS // 4]]
    chosen = np.union1d(common, rng.permutation(clean)[:CLEAN_WORDS])
    machine = None
    for _ in range(ROUNDS):
        order = np.lexsort((of, -scores[of], usual[of], texts))
        nth = np.arange(len(order)) - np.searchsorted(texts[order], texts[order])
        picked = order[(nth < WITNESSES) & (scores[of[order]] > 0) & ~usual[of[order]]]
        found, count = np.unique(of[picked], return_counts=True)
        if not len(found):
            break
        chosen = np.union1d(chosen, clean[np.argsort(-scores[clean], kind="stable")[: CLEAN_WORDS // 8]])
        chosen = np.setdiff1d(chosen, found[in_clean[found] == 0])
        rows = np.concatenate([found, chosen])
        weights = np.concatenate([count, 1 + np.sqrt(in_clean[chosen])])
        landmarks = np.union1d(found[np.argsort(-count, kind="stable")[: LANDMARKS // 2]], common[: LANDMARKS // 4])
        landmarks = np.union1d(landmarks, rng.permutation(chosen)[: LANDMARKS // 4])
        machine = fit(words[rows], np.arange(len(rows)) < len(found), weights, words[landmarks])
        scores = machine.decide(words)
    return machine


def _first_guess(words: np.ndarray, in_toxic: np.ndarray, in_clean: np.ndarray, share: float) -> np.ndarray:
    """For each word, the strongest evidence of any of its runs; 0 if they are no more toxic than others."""
    runs = _runs(words)
    ids, at = np.unique(runs, return_inverse=True)
    at = at.reshape(runs.shape)
    bad = np.bincount(at.ravel(), np.repeat(in_toxic, runs.shape[1]), len(ids))
    good = np.bincount(at.ravel(), np.repeat(in_clean, runs.shape[1]), len(ids))
    n = np.maximum(bad + good, 1)
    # Lower end of the share of toxic texts among those with the run (Wilson's interval).
    z2 = 4.0
    low = (bad / n + z2 / (2 * n) - np.sqrt(z2 * (bad / n * (1 - bad / n) + z2 / (4 * n)) / n)) / (1 + z2 / n)
    best = np.where((ids > 0) & (low > share), low, 0)[at].max(1)
    return np.where(best > GUESS_FROM, best, 0)
