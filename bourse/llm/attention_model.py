"""A causal self-attention language model over subword symbols, in numpy.

A text is cut into blocks. Each symbol attends to the symbols up to itself in its own block and to the whole block
before, so neighbouring context windows overlap by half, every symbol is predicted exactly once, and one batched
multiplication serves all blocks. The next symbol is predicted in two steps, its class and then the symbol within the
class, which costs twice the square root of the vocabulary instead of all of it.

Subwords beyond the most frequent ones share one symbol; their own probability comes from their counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 16
CLASSES = 40           # and as many symbols in each
SIZE = 32              # numbers per vector
KEY = 16               # numbers that queries and keys are compared by
END, RARE = 0, 1       # the end of a text, which also stands before its beginning, and all rare subwords
STEP_BLOCKS = 128
FUTURE = np.float32(-1e9)


@dataclass
class Vocabulary:
    """``symbol`` of each subword id, and the natural logarithm of its share of its symbol (0 unless rare)."""

    symbol: np.ndarray
    log_share: np.ndarray


def vocabulary_of(counts: np.ndarray, texts: int) -> tuple[Vocabulary, np.ndarray]:
    """Symbols for subword ids by ``counts``, and how often each symbol occurs in ``texts`` texts."""
    frequent = np.argsort(-counts, kind="stable")[:CLASSES * CLASSES - 2]
    frequent = frequent[counts[frequent] > 0]
    symbol = np.full(len(counts), RARE, np.int32)
    symbol[frequent] = np.arange(len(frequent)) + 2
    rare = symbol == RARE
    log_share = np.where(rare, np.log((counts + 1.0) / max((counts + 1.0)[rare].sum(), 1)), 0.0)
    occurrences = np.zeros(CLASSES * CLASSES)
    occurrences[[END, RARE]] = texts, counts[rare].sum()
    occurrences[2:2 + len(frequent)] = counts[frequent]
    return Vocabulary(symbol, log_share), occurrences


Weights = dict[str, np.ndarray]


def new_weights(occurrences: np.ndarray, seed: int = 17) -> Weights:
    """Random vectors; the output starts at the symbols' frequencies in the corpus."""
    random = np.random.default_rng(seed)
    log_n = np.log(occurrences + 0.1).reshape(CLASSES, CLASSES)
    weights = {name: random.normal(0, SIZE ** -0.5, (SIZE, size))
               for name, size in (("query", KEY), ("key", KEY), ("value", SIZE), ("own", SIZE))}
    weights |= {"symbols": random.normal(0, 1, (CLASSES * CLASSES, SIZE)), "distance": np.zeros(2 * BLOCK),
                "classes": np.zeros((SIZE, CLASSES)), "class_bias": np.log(np.exp(log_n).sum(1) / np.exp(log_n).sum()),
                "members": np.zeros((CLASSES, SIZE, CLASSES)), "member_bias": log_n - np.log(np.exp(log_n).sum(1, keepdims=True))}
    return {name: w.astype(np.float32) for name, w in weights.items()}


def in_blocks(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts as rows of ``BLOCK``: what is read, what is to be predicted (-1: nothing), and the text's number.

    Each text begins with a block of context only.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    blocks = 1 - (-sizes // BLOCK)
    first = (np.cumsum(blocks) - blocks) * BLOCK
    read, wanted = np.zeros(blocks.sum() * BLOCK, np.int32), np.full(blocks.sum() * BLOCK, -1, np.int32)
    for text, start in zip(texts, (first + BLOCK).tolist(), strict=True):
        read[start + 1:start + 1 + len(text)] = text
        wanted[start:start + len(text)] = text
        wanted[start + len(text)] = END
    return read.reshape(-1, BLOCK), wanted.reshape(-1, BLOCK), np.repeat(np.arange(len(texts)), blocks)


def distances() -> np.ndarray:
    """How far back each symbol of the last two blocks lies from each of the own block; negative: ahead."""
    return np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)


def softmax(scores: np.ndarray) -> np.ndarray:
    """In place, along the last axis. Weights stay far too small for an overflow, so no maximum is taken off."""
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[-1], np.float32))[..., None]
    return scores


def squashed(values: np.ndarray) -> np.ndarray:
    """Into -1 to 1; its slope is the square of 1 minus the result's magnitude."""
    return values / (1 + np.abs(values))


def windows(rows: np.ndarray) -> np.ndarray:
    """The last two blocks before the end of each block but the first, by (block, column, place), without a copy."""
    return np.lib.stride_tricks.sliding_window_view(rows, 2 * BLOCK, axis=0)[::BLOCK]


def projected(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Their product, 64 rows at a time: larger ones start threads, which take the cores of a cluster's other tasks."""
    found, whole = np.empty((len(rows), matrix.shape[1]), rows.dtype), len(rows) // 64 * 64
    np.matmul(rows[:whole].reshape(-1, 64, rows.shape[1]), matrix, out=found[:whole].reshape(-1, 64, matrix.shape[1]))
    np.matmul(rows[whole:], matrix, out=found[whole:])
    return found


def by_class(symbols: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Places of the symbols of each class."""
    classes = symbols // CLASSES
    order = np.argsort(classes.astype(np.int16), kind="stable")
    edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    return [(c, order[edges[c]:edges[c + 1]]) for c in range(CLASSES) if edges[c] < edges[c + 1]]


def masked_bias(weights: Weights) -> np.ndarray:
    back = distances()
    return np.where(back < 0, FUTURE, weights["distance"][np.maximum(back, 0)]).astype(np.float32)


class Scorer:
    """Scores texts with trained weights; everything that depends on one symbol alone is worked out beforehand."""

    def __init__(self, weights: Weights):
        self.weights, self.bias = weights, masked_bias(weights)
        symbols = weights["symbols"]
        one = np.ones((len(symbols), 1), np.float32)  # mixed like a value, it gives the sum to divide by
        self.tables = np.hstack([symbols @ weights["query"] * np.float32(KEY ** -0.5), symbols @ weights["key"],
                                 symbols @ weights["own"], symbols @ weights["value"], one])

    def log_probabilities(self, texts: list[np.ndarray], step: int = 256) -> np.ndarray:
        """Natural logarithm of each text's probability, its end included."""
        read, wanted, text = in_blocks(texts)
        totals = np.zeros(len(texts))
        for at in range(1, len(read), step):
            hidden = self.hidden(read[at - 1:at + step])
            targets = wanted[at:at + step].ravel()
            counted = np.flatnonzero(targets >= 0)
            found = self.predicted(hidden[counted], targets[counted])
            totals += np.bincount(np.repeat(text[at:at + step], BLOCK)[counted], found, len(texts))
        return totals

    def hidden(self, read: np.ndarray) -> np.ndarray:
        """What each symbol and those before it say about the next, for all blocks but the first."""
        rows = self.tables[read.ravel()]
        own, both = rows[BLOCK:].reshape(len(read) - 1, BLOCK, -1), windows(rows)
        scores = own[..., :KEY] @ both[:, KEY:2 * KEY]
        scores += self.bias
        mixed = np.exp(scores, out=scores) @ both[:, -SIZE - 1:].transpose(0, 2, 1)
        return squashed(mixed[..., :SIZE] / mixed[..., SIZE:] + own[..., 2 * KEY:2 * KEY + SIZE]).reshape(-1, SIZE)

    def predicted(self, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
        ones = np.ones(CLASSES, np.float32)

        def log_softmax_at(scores: np.ndarray, places: np.ndarray) -> np.ndarray:
            chosen = scores[np.arange(len(scores)), places]
            return chosen - np.log(np.exp(scores, out=scores) @ ones)
        scores = projected(hidden, self.weights["classes"])
        scores += self.weights["class_bias"]
        found = log_softmax_at(scores, targets // CLASSES)
        for c, places in by_class(targets):
            scores = projected(hidden[places], self.weights["members"][c])
            scores += self.weights["member_bias"][c]
            found[places] += log_softmax_at(scores, targets[places] % CLASSES)
        return found


def gradients(w: Weights, before: np.ndarray, own: np.ndarray, wanted: np.ndarray) -> Weights:
    """Gradients of the mean negative logarithm over blocks ``own``, each with the block before it."""
    scale, symbols = np.float32(KEY ** -0.5), np.concatenate([before, own], axis=1)
    x = w["symbols"][symbols]
    x_own = x[:, BLOCK:]
    queries, keys, values = x_own @ w["query"] * scale, x @ w["key"], x @ w["value"]
    attention = softmax(queries @ keys.transpose(0, 2, 1) + masked_bias(w))
    hidden = squashed(attention @ values + x_own @ w["own"])

    targets, flat = wanted.ravel(), hidden.reshape(-1, SIZE)
    counted = np.flatnonzero(targets >= 0)
    h, t = flat[counted], targets[counted]
    share = np.float32(1 / max(len(t), 1))
    error = softmax(h @ w["classes"] + w["class_bias"])
    error[np.arange(len(t)), t // CLASSES] -= 1
    g = {"classes": h.T @ error * share, "class_bias": error.sum(0) * share,
         "members": np.zeros_like(w["members"]), "member_bias": np.zeros_like(w["member_bias"])}
    d_h = error @ w["classes"].T
    for c, places in by_class(t):
        error = softmax(h[places] @ w["members"][c] + w["member_bias"][c])
        error[np.arange(len(places)), t[places] % CLASSES] -= 1
        g["members"][c], g["member_bias"][c] = h[places].T @ error * share, error.sum(0) * share
        d_h[places] += error @ w["members"][c].T

    d_mixed = np.zeros_like(flat)
    d_mixed[counted] = d_h * share * (1 - np.abs(h)) ** 2
    d_mixed = d_mixed.reshape(hidden.shape)
    d_attention = d_mixed @ values.transpose(0, 2, 1)
    d_scores = attention * (d_attention - (attention * d_attention).sum(-1, keepdims=True))
    d_queries, d_keys = d_scores @ keys * scale, d_scores.transpose(0, 2, 1) @ queries
    d_values = attention.transpose(0, 2, 1) @ d_mixed
    back = distances()
    g["distance"] = np.bincount(np.maximum(back, 0).ravel(), np.where(back < 0, 0, d_scores.sum(0)).ravel(), 2 * BLOCK)

    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])
    g |= {"query": joined(x_own, d_queries), "key": joined(x, d_keys), "value": joined(x, d_values), "own": joined(x_own, d_mixed)}
    d_x = d_keys @ w["key"].T + d_values @ w["value"].T
    d_x[:, BLOCK:] += d_queries @ w["query"].T + d_mixed @ w["own"].T
    order = np.argsort(symbols.ravel(), kind="stable")
    present, first = np.unique(symbols.ravel()[order], return_index=True)
    g["symbols"] = np.zeros_like(w["symbols"])
    g["symbols"][present] = np.add.reduceat(d_x.reshape(-1, SIZE)[order], first)
    return g


def train(weights: Weights, texts: list[np.ndarray], symbols: int, rate: float = 0.02, seed: int = 3) -> Weights:
    """Weights after passes over ``texts`` in random order (Adam, falling rate).

    The first pass is always completed; further ones follow until ``symbols`` have been seen.
    """
    w = {n: v.copy() for n, v in weights.items()}
    read, wanted, _ = in_blocks(texts)
    usable = np.flatnonzero((wanted >= 0).any(1))
    steps = max(1, -(-symbols // (STEP_BLOCKS * BLOCK)), -(-len(usable) // STEP_BLOCKS))
    random, order = np.random.default_rng(seed), np.zeros(0, np.int64)
    mean, square = ({n: np.zeros_like(v) for n, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        while len(order) < STEP_BLOCKS:
            order = np.concatenate([order, random.permutation(usable)])
        chosen, order = order[:STEP_BLOCKS], order[STEP_BLOCKS:]
        now = np.float32(rate * (1 - 0.9 * step / steps) * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step))
        for name, g in gradients(w, read[chosen - 1], read[chosen], wanted[chosen]).items():
            mean[name] += np.float32(0.1) * (g - mean[name])
            square[name] += np.float32(0.01) * (g * g - square[name])
            w[name] -= (now * mean[name] / (np.sqrt(square[name]) + np.float32(1e-8))).astype(np.float32)
    return w
