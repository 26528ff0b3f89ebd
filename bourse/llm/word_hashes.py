"""64-bit hashes of all words of a text at once, the same in every process."""

from __future__ import annotations

import numpy as np

FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])  # ASCII letters, digits, all beyond ASCII


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    values = (values ^ values >> np.uint64(32)) * MIX
    values = (values ^ values >> np.uint64(29)) * FACTOR
    return values ^ values >> np.uint64(32)


def bytes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def word_hashes(data: np.ndarray, part_of_word: np.ndarray) -> np.ndarray:
    """One hash per word, in order; ``part_of_word`` says for each byte value whether words hold it."""
    return words_in(data, part_of_word)[1]


def words_in(data: np.ndarray, part_of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    inside = part_of_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.concatenate([[0], edges])
    if len(edges) % 2:
        edges = np.append(edges, len(data))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), FACTOR))
    return starts, mixed(np.add.reduceat((data[inside] + np.uint64(1)) * powers[place], first))
