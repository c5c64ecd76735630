"""Byte-level BPE encoding and decoding by joining halves.

Splitting a text into pieces and a piece into tokens are both done on halves
that are then joined.  A join redoes a window around the cut and widens it
until what lies outside can no longer change:

* A piece of the split pattern depends on its own characters and the two
  after it.  So pieces that end two characters before the cut are settled,
  and the right half's pieces hold from the first boundary that the redone
  window shares with them.
* A token sequence is the BPE encoding of its bytes exactly when every two
  neighbours encode to themselves.  So a redone window is settled when it
  fits the token before it and the token after it.

Short pieces, and so most words, are merged by the definition, all new ones of
a slice of texts together.  Decoding concatenates the halves' bytes.  The vocabulary is the content of a
rank file (one base64 token and its rank a line); tasks get it with the
function, so executors need no copy of the file.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from larkspur.llm.shipping import ship_package
from larkspur.llm.wordhash import slices

# The split pattern that belongs to the rank files, with \s spelled out as Unicode white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# The same matches in texts of the first 256 characters (Latin-1), for a regular expression engine
# three times as fast that does not know Unicode classes.
_LATIN_LETTERS, _LATIN_NUMBERS, _LATIN_SPACE = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
_LATIN_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN_LETTERS}]+| ?[{_LATIN_NUMBERS}]+"
    rf"| ?[^{_LATIN_SPACE}{_LATIN_LETTERS}{_LATIN_NUMBERS}]+|[{_LATIN_SPACE}]+(?![^{_LATIN_SPACE}])|[{_LATIN_SPACE}]+"
)
_LOOKAHEAD = 2  # characters after a piece that can change it
_LEAF_CHARS = 1 << 16
_LEAF_BYTES = 24
_SHORT_BYTES = 128
_CACHED_PIECES = 150_000
_RUN_PIECES = 100_000  # looked up at once
_SLICE_BYTES = 1_000_000  # split into pieces at once, each of which is a Python string
_NO_RANK = 1 << 40


def read_vocabulary(path: str) -> bytes:
    """The content of a rank file; a vocabulary of 50,000 tokens is under 1 MB."""
    with open(path, "rb") as file:
        return file.read()


class ShortEncoder:
    """BPE by the definition for many pieces at once: each step merges one pair in every piece that still has one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks.get(bytes([value]), -1) for value in range(256)], dtype=np.int64)
        halves = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        # The last row is no pair, for searches that end behind all others.
        table = np.array(sorted(halves) + [(1 << 62, 0)], dtype=np.int64)
        self.pairs, self.merged = np.ascontiguousarray(table[:, 0]), np.ascontiguousarray(table[:, 1])
        # What any two bytes merge to, at 256 times the first and once the second.
        self.first = self.order(np.repeat(self.bytes, 256), np.tile(self.bytes, 256), np.zeros(1, dtype=np.int64))

    def order(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """A number for each two neighbours, least for the pair to merge first: their token's rank, then their place."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at] << 32 | place, 1 << 62)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece; none may be empty."""
        if not pieces:
            return []
        ends = np.cumsum(np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)))
        starts, size = np.append(0, ends[:-1]), int(ends[-1])
        # Tokens stand where they start.  Those merged away are -1, and so is the one at the end, next to every first and last.
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.int64)
        tokens = np.append(self.bytes[data], -1)
        if (tokens[:-1] < 0).any():
            raise KeyError("the vocabulary lacks a byte of the text")
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1], before[starts] = size, size
        order = np.full(size + 1, 1 << 62)
        order[:-2] = self.first[data[:-1] << 8 | data[1:]] + np.arange(size - 1)
        order[ends - 1] = 1 << 62
        while True:
            lowest = np.minimum.reduceat(order[:-1], starts)
            lowest = lowest[lowest < 1 << 62]
            if not len(lowest):
                break
            merged, at = lowest >> 32, lowest & 0xFFFFFFFF
            gone, previous = after[at], before[at]
            following = after[gone]
            tokens[at], tokens[gone], order[gone] = merged, -1, 1 << 62
            after[at], before[following] = following, at
            order[at] = self.order(merged, tokens[following], at)
            order[previous] = self.order(tokens[previous], merged, previous)
        kept = tokens[:-1] >= 0
        packed = tokens[:-1][kept].astype("<i4").tobytes()
        cuts = (4 * np.cumsum(kept)[ends - 1]).tolist()
        return [packed[low:high] for low, high in zip([0, *cuts], cuts)]


class PairEncoder(dict):
    """Maps a piece of text to its token ids (packed 32-bit integers), computing it at first use."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.find_any = regex.compile(SPLIT_PATTERN).findall
        self.find_latin = re.compile(_LATIN_PATTERN).findall
        self.pairs: dict[int, bool] = {}
        self.short = ShortEncoder(self.ranks)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _CACHED_PIECES:
            self.clear()
        data = piece.encode("utf-8")
        ids = [self.ranks[data]] if data in self.ranks else self.encode_bytes(data)
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(data) <= 64:
            self[piece] = packed
        return packed

    def learn(self, pieces: list[str]) -> None:
        """Remember the token ids of short ``pieces``, at most ``_RUN_PIECES``, which are merged together."""
        data = [piece.encode("utf-8") for piece in pieces]
        short = [k for k, value in enumerate(data) if len(value) <= _LEAF_BYTES and value not in self.ranks]
        if len(self) + len(short) > _CACHED_PIECES:
            self.clear()
        self.update(zip([pieces[k] for k in short], self.short.encode([data[k] for k in short])))

    def merge(self, data: bytes) -> list[int]:
        """BPE by the definition: merge the neighbours of lowest rank, the leftmost first."""
        if len(data) > _SHORT_BYTES:
            return self.merge_long(data)
        rank = self.ranks.get
        cuts = list(range(len(data) + 1))
        pairs = [rank(data[i : i + 2], _NO_RANK) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < _NO_RANK:
            at = pairs.index(lowest)
            del cuts[at + 1], pairs[at]
            if at < len(pairs):
                pairs[at] = rank(data[cuts[at] : cuts[at + 2]], _NO_RANK)
            if at:
                pairs[at - 1] = rank(data[cuts[at - 1] : cuts[at + 1]], _NO_RANK)
        return [self.ranks[data[low:high]] for low, high in zip(cuts, cuts[1:])]

    def merge_long(self, data: bytes) -> list[int]:
        """The same as ``merge``, with the neighbours in a heap, for which long runs of one letter are no trouble."""
        rank, size = self.ranks.get, len(data)
        # Tokens go from each start to the next; the token at a start that was merged away has no end.
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(found, at, at + 2) for at in range(size - 1) if (found := rank(data[at : at + 2])) is not None]
        heapify(heap)
        while heap:
            _, at, stop = heappop(heap)
            middle = end[at]
            if not middle or middle >= size or end[middle] != stop:
                continue
            end[at], end[middle] = stop, 0
            if stop < size:
                before[stop] = at
                if (found := rank(data[at : end[stop]])) is not None:
                    heappush(heap, (found, at, end[stop]))
            if at and (found := rank(data[before[at] : stop])) is not None:
                heappush(heap, (found, before[at], stop))
        return [self.ranks[data[at:stop]] for at, stop in enumerate(end) if stop]

    def encode_bytes(self, data: bytes) -> list[int]:
        """Token ids of one piece: short ones by definition, longer ones by joining halves."""
        if len(data) <= _LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join_tokens(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they meet."""
        # One number takes a third of the memory of a tuple of two.
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= _CACHED_PIECES:
                self.pairs.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.pairs[pair] = known
        return known

    def join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of the joined bytes of two encodings: a window at the border is encoded again and doubled until both its ends fit."""
        before, after, window, step = len(left), 0, [], 1
        while True:
            low = window[0] if window else right[after] if after < len(right) else None
            if before and low is not None and not self.fits(left[before - 1], low):
                before = max(before - step, 0)
                after = max(after, 1)
            elif window and after < len(right) and not self.fits(window[-1], right[after]):
                after = min(after + step, len(right))
            else:
                return left[:before] + window + right[after:]
            window = self.merge(b"".join(self.tokens[i] for i in left[before:] + right[:after]))
            step *= 2

    def find_pieces(self, text: str) -> list[str]:
        """Matches of the split pattern in a text, from its start."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.find_any(text)
        return self.find_latin(text)

    def pieces(self, text: str) -> list[str]:
        """Matches of the split pattern in a text: short ones directly, longer ones by joining halves."""
        if len(text) <= _LEAF_CHARS:
            return self.find_pieces(text)
        half = len(text) // 2
        return self.join_pieces(self.pieces(text[:half]), self.pieces(text[half:]))

    def join_pieces(self, left: list[str], right: list[str]) -> list[str]:
        """Pieces of the joined text of two halves."""
        before, width = len(left), 0
        while before and width < _LOOKAHEAD:
            before -= 1
            width += len(left[before])
        after = 4
        while True:
            window = "".join(left[before:] + right[:after])
            redone = self.find_pieces(window)
            if after >= len(right):
                return left[:before] + redone
            ends = np.cumsum([len(piece) for piece in redone])
            own = width + np.cumsum([len(piece) for piece in right[:after]])
            shared = np.intersect1d(ends[ends <= len(window) - _LOOKAHEAD], own)
            if len(shared):
                return left[:before] + redone[: int(np.searchsorted(ends, shared[0])) + 1] + right[int(np.searchsorted(own, shared[0])) + 1 :]
            after *= 2

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed little-endian 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` for each text; texts that are encoded together share the work on new words."""
        pieces: list[str] = []
        ends = [0]
        for text in texts:
            pieces += self.pieces(text)
            ends.append(len(pieces))
        packed: list[bytes] = []
        for at in range(0, len(pieces), _RUN_PIECES):
            run = pieces[at : at + _RUN_PIECES]
            found = list(map(self.get, run))
            new = [k for k, ids in enumerate(found) if ids is None]
            self.learn(list({run[k] for k in new}))
            for k in new:
                found[k] = self[run[k]]
            packed += found
        return [b"".join(packed[low:high]) for low, high in zip(ends, ends[1:])]

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """``encode`` for each text of an Arrow array, a slice of bounded size at a time; null texts have no tokens."""
        for part in slices(texts, _SLICE_BYTES):
            yield from self.encode_all([value or "" for value in part.to_pylist()])

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a token sequence."""
        if len(ids) <= _LEAF_CHARS:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def decode_column(self, sequences: pa.Array) -> Iterator[bytes]:
        """``decode`` for each list of an Arrow array; null lists give no bytes."""
        for ids in sequences:
            # Arrow's own way to Python numbers takes several times as long as decoding them.
            yield self.decode(ids.values.to_numpy(zero_copy_only=False).tolist()) if ids.is_valid else b""


@lru_cache(maxsize=2)
def pair_encoder(vocabulary: bytes) -> PairEncoder:
    """The encoder of a vocabulary, built once in each Python process."""
    return PairEncoder(vocabulary)


def token_ids(text: Column, vocabulary: bytes) -> Column:
    """Token ids (array of int) of a text column, without special tokens; null texts have none."""

    ship_package()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = pair_encoder(vocabulary)
        packed = list(encoder.encode_column(texts))
        offsets = np.zeros(len(packed) + 1, dtype=np.int32)
        np.cumsum([len(value) // 4 for value in packed], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))

    # Not repeatable in the eyes of the optimizer, so ids that are used twice are computed once.
    return encode.asNondeterministic()(text)


def decoded_bytes(ids: Column, vocabulary: bytes) -> Column:
    """Bytes (binary) of a column of token ids; null or empty arrays give no bytes.

    An id that the vocabulary lacks is an error, not an empty token.
    """

    ship_package()

    @F.arrow_udf("binary")
    def decode(sequences: pa.Array) -> pa.Array:
        encoder = pair_encoder(vocabulary)
        return pa.array(list(encoder.decode_column(sequences)), pa.binary())

    return decode(ids)
