"""SentencePiece BPE encoding and decoding as vectorised merge rounds.

``encode`` and ``decode`` are column functions. Inside an Arrow batch every
distinct chunk of text is encoded once: all chunks lie in one flat symbol
array, each round finds the best-ranked pair of every chunk with one segmented
minimum, merges the leftmost such pair of all chunks at once and compacts the
array, until no pair is left. One merge per chunk and round is what makes the
ids equal those of the sentencepiece library, whose merges may unlock a better
pair than the one just used.

Text is cut where no vocabulary piece can reach across, so the chunks are
independent. A null text encodes like an empty one, to no ids.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how pieces write a space
NO_PAIR = np.iinfo(np.int64).max
CACHED_CHUNKS = 400_000
BLOCK = 4096


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


@dataclass
class Vocabulary:
    """Lookup arrays of one model. Symbols are piece ids; characters that only occur inside
    longer pieces get numbers above them, and characters in no piece are -1."""

    symbol_of_char: np.ndarray  # by code point
    pair_keys: np.ndarray       # left symbol << 32 | right symbol, sorted
    pair_ranks: np.ndarray      # 0 is merged first
    pair_symbols: np.ndarray
    neighbours: np.ndarray      # code point pairs that lie side by side in some piece, sorted
    byte_ids: np.ndarray
    size: int
    piece_bytes: np.ndarray     # the UTF-8 bytes of all pieces
    piece_starts: np.ndarray
    piece_lengths: np.ndarray


def read_vocabulary(model: bytes) -> Vocabulary:
    processor = SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    pieces = [processor.id_to_piece(i) for i in range(size)]
    byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    special = {i for i in range(size) if processor.is_control(i) or processor.is_unknown(i)
               or processor.is_byte(i)}
    symbols = {p: i for i, p in enumerate(pieces) if i not in special}
    if any(SPACE in p.lstrip(SPACE) for p in symbols):
        raise ValueError("a vocabulary with pieces that span words is not supported")
    for char in sorted({c for p in symbols for c in p}):
        symbols.setdefault(char, size + len(symbols))
    by_char = np.full(0x110000, -1, np.int64)
    for p, i in symbols.items():
        if len(p) == 1:
            by_char[ord(p)] = i
    scores = {i: processor.get_score(i) for p, i in symbols.items() if i < size}
    rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
    pairs = sorted(
        (symbols[p[:k]] << 32 | symbols[p[k:]], rank[scores[i]], i)
        for p, i in symbols.items() if i < size
        for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
    keys, ranks, merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
    side_by_side = {ord(a) << 32 | ord(b) for p in symbols for a, b in zip(p, p[1:], strict=False)}
    raw = [b"" if processor.is_control(i) else bytes([int(p[3:5], 16)]) if processor.is_byte(i)
           else " ⁇ ".encode() if processor.is_unknown(i)
           else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
    lengths = np.array([len(b) for b in raw])
    return Vocabulary(by_char, keys, ranks, merged, np.array(sorted(side_by_side)), byte_ids, size,
                      np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - lengths, lengths)


def split_chunks(text: str) -> list[str]:
    """Words, each without the one space in front; further spaces stay with the word they precede."""
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " ":
        return [c[1:] for c in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


class Encoder:
    """Encodes texts and remembers the ids of the chunks seen so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = defaultdict(count().__next__)  # a new chunk gets the next number
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if len(self.rows) > CACHED_CHUNKS:
            self.forget()
        chunks = [split_chunks(t) if t else [] for t in texts]
        sizes = [len(part) for part in chunks]
        where = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(chunks)), np.int64, sum(sizes))
        if len(self.rows) > len(self.starts):
            self.learn(list(islice(self.rows, len(self.starts), None)))
        lengths = self.lengths[where]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        return ragged_take(self.ids, self.starts[where], lengths), np.diff(ends[at])

    def learn(self, chunks: list[str]) -> None:
        # Blocks whose arrays fit a core's cache; a round passes over them many times.
        chunks = [SPACE + c.replace(" ", SPACE) for c in chunks]
        blocks = [merge_rounds(self.vocabulary, chunks[i:i + BLOCK])
                  for i in range(0, len(chunks), BLOCK)]
        ids, lengths = (np.concatenate(x) for x in zip(*blocks, strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])


def pair_ranks(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge rank (or NO_PAIR) and merged symbol of each pair of symbols."""
    key = left << 32 | right
    at = np.minimum(np.searchsorted(v.pair_keys, key), len(v.pair_keys) - 1)
    known = (v.pair_keys[at] == key) & (left >= 0) & (right >= 0)
    return np.where(known, v.pair_ranks[at], NO_PAIR), v.pair_symbols[at]


def merge_rounds(v: Vocabulary, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all chunks in one array, and the number of ids of each chunk."""
    chars = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64)
    chunk = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
    symbol, place = v.symbol_of_char[chars], np.arange(len(chars))
    # A segment ends where a chunk does, or between characters that no piece holds side by side.
    beside = chars[:-1] << 32 | chars[1:]
    at = np.minimum(np.searchsorted(v.neighbours, beside), len(v.neighbours) - 1)
    cut = (chunk[1:] != chunk[:-1]) | (v.neighbours[at] != beside)
    segment = np.concatenate([[0], np.cumsum(cut)]).astype(np.int64)
    done_symbol, done_place = [], []
    rank = np.full(len(symbol), NO_PAIR)
    merged = np.full(len(symbol), -1, np.int64)
    rank[:-1], merged[:-1] = pair_ranks(v, symbol[:-1], symbol[1:])
    rank[:-1][cut] = NO_PAIR
    while len(symbol):
        first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        sizes = np.diff(np.append(first, len(symbol)))
        best = np.minimum.reduceat(rank, first)
        live = np.repeat(best < NO_PAIR, sizes)
        if not live.all():
            done_symbol.append(symbol[~live])
            done_place.append(place[~live])
            symbol, place, segment, rank, merged = (x[live] for x in (symbol, place, segment, rank, merged))
            sizes, best = sizes[best < NO_PAIR], best[best < NO_PAIR]
            if not len(symbol):
                break
        # The leftmost best pair of every segment.
        hits = np.flatnonzero(rank == np.repeat(best, sizes))
        left = hits[np.concatenate([[True], segment[hits[1:]] != segment[hits[:-1]]])]
        symbol[left] = merged[left]
        keep = np.ones(len(symbol), bool)
        keep[left + 1] = False
        left = left - np.arange(len(left))  # positions after compaction
        symbol, place, segment, rank, merged = (x[keep] for x in (symbol, place, segment, rank, merged))
        changed = np.concatenate([left, left[left > 0] - 1])
        rank[changed] = NO_PAIR
        changed = changed[changed + 1 < len(symbol)]
        changed = changed[segment[changed] == segment[changed + 1]]
        rank[changed], merged[changed] = pair_ranks(v, symbol[changed], symbol[changed + 1])
    symbol, place = np.concatenate(done_symbol), np.concatenate(done_place)
    order = np.argsort(place)
    symbol, place = symbol[order], place[order]
    # Characters without a piece of their own are written as their UTF-8 bytes.
    odd = np.flatnonzero((symbol < 0) | (symbol >= v.size))
    if len(odd):
        raw = [chr(c).encode() for c in chars[place[odd]]]
        width = np.ones(len(symbol), np.int64)
        width[odd] = [len(b) for b in raw]
        symbol, place = np.repeat(symbol, width), np.repeat(place, width)
        spots = ragged_take(np.arange(len(symbol)), (np.cumsum(width) - width)[odd], width[odd])
        symbol[spots] = v.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return symbol.astype(np.int32), np.bincount(chunk[place], minlength=len(chunks))


def decode_ids(v: Vocabulary, ids: np.ndarray) -> str:
    """The text of ``ids``, without the space that encoding puts in front."""
    raw = ragged_take(v.piece_bytes, v.piece_starts[ids], v.piece_lengths[ids]).tobytes()
    return raw.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """One encoder per Python worker and model, kept between tasks."""
    return Encoder(read_vocabulary(model))


def read_model(path: str) -> bytes:
    """The model file; its bytes travel with the job, so only the caller needs the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_array(texts: pa.Array, model: bytes) -> pa.ListArray:
    ids, lengths = encoder(model).encode(texts.to_pylist())
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))


def decode_array(lists: pa.ListArray, model: bytes) -> pa.Array:
    v = encoder(model).vocabulary
    return pa.array([None if x.values is None else decode_ids(v, x.values.to_numpy(zero_copy_only=False))
                     for x in lists], pa.string())


def in_parts(array: pa.Array, rows: int = 500) -> Iterator[pa.Array]:
    """Slices of a batch, so that working memory doesn't follow the batch size."""
    for at in range(0, max(len(array), 1), rows):
        yield array.slice(at, rows)


def encode(text: Column | str, model: bytes) -> Column:
    """Ids of each text as array<int>, without begin or end ids; none for null and empty texts."""
    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([encode_array(part, model) for part in in_parts(texts)])
    return encode_batch(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text of each array of ids; null stays null."""
    @F.arrow_udf("string")
    def decode_batch(lists: pa.Array) -> pa.Array:
        return decode_array(lists, model)
    return decode_batch(ids)


def round_trip(text: Column | str, model: bytes) -> Column:
    """Struct of ``ids`` and of the text ``decoded`` from them, in one pass over the data."""
    @F.arrow_udf("ids array<int>, decoded string")
    def code_batch(texts: pa.Array) -> pa.Array:
        coded = []
        for part in in_parts(texts):
            ids = encode_array(part, model)
            coded.append(pa.StructArray.from_arrays([ids, decode_array(ids, model)], names=["ids", "decoded"]))
        return pa.concat_arrays(coded)
    return code_batch(text)
