"""A gap-weighted subsequence kernel on short strings, and a support vector machine over it.

Two strings are alike when they share subsequences of three letters. A
subsequence counts ``DECAY`` less for every letter it skips, and at most two
may be skipped, so ``idiot``, ``id-iot`` and ``idxiot`` stay close. The machine
sees a string through its kernel values with a fixed set of landmark strings
(the Nyström approximation). Its decision is then linear in the subsequences,
so it is stored as one weight for each of them, and scoring a string needs no
landmark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LETTERS = 64  # letter classes; 0 pads
WIDTH = 24  # letters of a string; callers cut longer ones into overlapping pieces
DECAY = 0.5
# The second and third letter's distance from the first, with the weight of what is skipped.
_SHAPES = [(i, j, DECAY ** (j - 2)) for j in range(2, 5) for i in range(1, j)]


def letter_classes() -> np.ndarray:
    """The class of each byte: white space and padding 0, other bytes 1 to 63, A-Z like a-z."""
    classes = np.zeros(256, np.uint8)
    classes[97:123] = np.arange(1, 27)
    classes[65:91] = np.arange(1, 27)
    classes[48:58] = 27 + np.arange(10) % 2
    rest = [b for b in range(33, 127) if not chr(b).isalnum()]
    classes[rest] = 29 + np.arange(len(rest)) % 3
    classes[128:] = 32 + np.arange(128) % 32  # the last byte of an accented letter tells it apart
    return classes


def subsequences(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and weights of each string's subsequences, scaled to length 1; weight 0 where there is none."""
    n, width = codes.shape
    wide = np.zeros((n, width + 4), np.int32)
    wide[:, 1 : width + 1] = codes  # a leading 0 marks the start of a string
    ids, weights = [], []
    for i, j, weight in _SHAPES:
        first, second, third = wide[:, : width + 4 - j], wide[:, i : width + 4 - j + i], wide[:, j:]
        ids.append((first * LETTERS + second) * LETTERS + third)
        real = (second > 0) & (third > 0)
        real[:, 1:] &= first[:, 1:] > 0
        weights.append(real * np.float32(weight))
    ids, weights = np.hstack(ids), np.hstack(weights)
    norm = np.sqrt((weights * weights).sum(1, keepdims=True))
    return ids, weights / np.maximum(norm, 1e-6)


def kernel(codes: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel values of each string with each landmark; the landmarks' subsequences, and each one's weights."""
    ids, weights = subsequences(landmarks)
    known, at = np.unique(ids, return_inverse=True)
    table = np.zeros((len(known), len(landmarks)), np.float32)
    np.add.at(table, (at.reshape(ids.shape), np.arange(len(landmarks))[:, None]), weights)
    out = np.zeros((len(codes), len(landmarks)), np.float32)
    for a in range(0, len(codes), 2048):
        ids, weights = subsequences(codes[a : a + 2048])
        at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
        weights = weights * (known[at] == ids)
        part = out[a : a + 2048]
        for k in range(ids.shape[1]):
            rows = np.flatnonzero(weights[:, k])
            part[rows] += weights[rows, k, None] * table[at[rows, k]]
    return out, known, table


@dataclass
class KernelMachine:
    weights: np.ndarray  # one for each subsequence
    bias: float

    def decide(self, codes: np.ndarray) -> np.ndarray:
        out = np.empty(len(codes), np.float32)
        for a in range(0, len(codes), 4096):
            ids, weights = subsequences(codes[a : a + 4096])
            out[a : a + 4096] = (self.weights[ids] * weights).sum(1)
        return out + np.float32(self.bias)


def fit(codes: np.ndarray, positive: np.ndarray, counts: np.ndarray, landmarks: np.ndarray, penalty: float = 1e-6, steps: int = 300) -> KernelMachine:
    """A squared-hinge machine on Nyström features; each string counts ``counts`` times, both classes the same in total."""
    among, known, table = kernel(landmarks, landmarks)
    values, vectors = np.linalg.eigh((among + among.T).astype(np.float64) / 2)
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    x = kernel(codes, landmarks)[0] @ root
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(positive, 1.0, -1.0)
    cost = 0.5 * counts / np.where(positive, counts[positive].sum(), counts[~positive].sum())
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-9
    for _ in range(steps):  # Newton steps on the rows within the margin
        inside = sign * (x @ w) < 1
        a = x[inside]
        new = np.linalg.solve((a * cost[inside, None]).T @ a + np.diag(ridge), a.T @ (cost[inside] * sign[inside]))
        if np.allclose(new, w, atol=1e-7):
            break
        w = 0.5 * w + 0.5 * new if _ > 20 else new
    weights = np.zeros(LETTERS**3, np.float32)
    weights[known] = table @ (root @ w[:-1])
    return KernelMachine(weights, float(w[-1]))
