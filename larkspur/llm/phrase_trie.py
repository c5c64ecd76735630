"""Counting the words and phrases of many texts in bounded memory.

Phrases of one to three words are paths in a trie over word ids.  The trie is
shallow: a path is one integer, and the paths of neighbouring first words share
a container, a table of counts.  A container that grows too large bursts into
smaller ones.  To make room, whole containers leave the trie as sorted runs,
largest first, and counting goes on with the others.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larkspur.llm.id_filter import BITS
from larkspur.llm.wordhash import mix64

ID_BITS = 21
_MASK = (1 << ID_BITS) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[list(b" \t")] = True


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words, pieces): the words of all texts in order, and for each the number of the piece that it stands in.

    A-Z are lower-cased.  Pieces end at ``. , ; : ! ?`` and line breaks, and
    with their text; words end at blanks and tabs, too.
    """
    text = pa.large_string()
    joined = pc.binary_join_element_wise(texts.cast(text), pa.scalar("", text), pa.scalar("\n", text), null_handling="replace", null_replacement="")
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = _LOWER[np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    inside = ~_OUTSIDE[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    pieces = np.cumsum(_BREAK[data])[starts]
    ends = np.append(0, np.cumsum(lengths)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    return words, pieces


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The slot in a table of bits for each pair of words, given by their checksums."""
    return mix64(first << np.uint64(32) | second) % np.uint64(BITS)


class PhraseTrie:
    """Counts of phrases of the texts added so far.

    Words and pairs are counted, or, with a table of bits for the pairs that
    are common, only runs of three words that consist of two such pairs.
    """

    def __init__(self, burst: int = 500_000, common_pairs: np.ndarray | None = None):
        self.burst, self.common_pairs = burst, common_pairs
        self.ids: dict[bytes, int] = {}
        # (lowest path, sorted paths, their counts) of each container, in order.
        self.containers = [(0, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]

    def __len__(self) -> int:
        """The number of distinct phrases held."""
        return sum(len(paths) for _, paths, _ in self.containers)

    def add(self, texts: pa.Array) -> None:
        """Count the phrases of some texts, which together have fewer than a million distinct words."""
        words, pieces = split_words(texts)
        coded = words.dictionary_encode()
        number = np.array([self.ids.setdefault(word, len(self.ids) + 1) for word in coded.dictionary.to_pylist()], dtype=np.int64)
        if len(self.ids) > _MASK:
            raise OverflowError("too many distinct words; release all containers and start a new trie earlier")
        path = number[coded.indices.to_numpy()] if len(number) else np.zeros(0, dtype=np.int64)
        first = path << (2 * ID_BITS)
        near = pieces[:-1] == pieces[1:]
        if self.common_pairs is None:
            phrases = [first, (first[:-1] | path[1:] << ID_BITS)[near]]
        else:
            checksum = np.array([crc32(word) for word in coded.dictionary.to_pylist()], dtype=np.uint64)[coded.indices.to_numpy()]
            slot = pair_slots(checksum[:-1], checksum[1:]).astype(np.int64)
            near &= (self.common_pairs[slot >> 6] >> (slot & 63) & 1).astype(bool)
            phrases = [(first[:-2] | path[1:-1] << ID_BITS | path[2:])[near[:-1] & near[1:]]]
        self._count(*np.unique(np.concatenate(phrases), return_counts=True))

    def release(self) -> tuple[pa.Array, pa.Array]:
        """Empty the largest container and return its (phrases, uses).

        The number of words counted in it comes last, under the empty phrase.
        """
        k = max(range(len(self.containers)), key=lambda at: len(self.containers[at][1]))
        low, paths, uses = self.containers[k]
        self.containers[k] = (low, paths[:0], uses[:0])
        words = pa.array([None, *self.ids], pa.large_binary()).cast(pa.large_string())
        parts = [words.take(pa.array(paths >> shift & _MASK)) for shift in (2 * ID_BITS, ID_BITS, 0)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()), null_handling="skip")
        single = uses[paths & ((1 << 2 * ID_BITS) - 1) == 0].sum()
        return pa.concat_arrays([phrases, pa.array([""], pa.large_string())]), pa.array(np.append(uses, single))

    def _count(self, paths: np.ndarray, counts: np.ndarray) -> None:
        cuts = [*np.searchsorted(paths, [low for low, _, _ in self.containers]).tolist(), len(paths)]
        grown = []
        for (low, held, uses), start, stop in zip(self.containers, cuts, cuts[1:]):
            if start < stop:
                held = np.concatenate([held, paths[start:stop]])
                order = np.argsort(held, kind="stable")
                held, uses = held[order], np.concatenate([uses, counts[start:stop]])[order]
                firsts = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
                held, uses = held[firsts], np.add.reduceat(uses, firsts)
            while len(held) > self.burst:
                half = self.burst // 2
                grown.append((low, held[:half], uses[:half]))
                low, held, uses = int(held[half]), held[half:], uses[half:]
            grown.append((low, held, uses))
        self.containers = grown

    def _run(self, paths: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
        words = pa.array([None, *self.ids], pa.large_binary()).cast(pa.large_string())
        parts = [words.take(pa.array(paths >> shift & _MASK)) for shift in (2 * ID_BITS, ID_BITS, 0)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()), null_handling="skip"), pa.array(counts)
