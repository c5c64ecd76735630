"""Word hashes, word shingles and sign fingerprints of many texts at once.

The helpers run inside Spark tasks on one Arrow batch of texts.  A word is a
run of ASCII letters and digits and of any characters outside ASCII; letters
are lower-cased, everything else separates words.  Work goes through slices
of bounded size, so a batch of long texts does not multiply in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)
_LANE_LIMIT = 255


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string array with about ``size`` bytes each (one text at least)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for low, high in zip(edges, edges[1:]):
        if high > low:
            yield texts.slice(low, high - low)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of lower-cased texts, one after the other, with eight zero bytes at the end; nulls are empty."""
    texts = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.zeros(high - low + 8, dtype=np.uint8)
    if high > low:
        data[: high - low] = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=high - low, offset=low)
    return data, offsets - low


def hash_words(texts: pa.Array, newline_breaks: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, words per unit, units per text) of the words of each text, in order.

    A unit is a whole text, or one line of it with ``newline_breaks``; a text
    has one more line than it has newline characters.  Null texts are empty.
    """
    data, offsets = text_bytes(texts)
    size = len(data) - 8
    body = data[:size]
    if newline_breaks:
        breaks = np.flatnonzero(body == 10)
        per_text = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
        units = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    else:
        per_text = np.ones(len(texts), dtype=np.int64)
        units = offsets[:-1]
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = _WORD_BYTE[body]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(first)
    length = np.flatnonzero(last) + 1 - start
    # Eight bytes from any position on, read as one little-endian integer.
    window = np.ndarray((size + 1,), dtype="<u8", buffer=data, strides=(1,))
    hashes = mix64((window[start] & _LOW_BYTES[np.minimum(length, 8)]) + np.uint64(0x9E3779B97F4A7C15))
    rest = np.flatnonzero(length > 8)
    done = 8
    while len(rest):
        part = window[start[rest] + done] & _LOW_BYTES[np.minimum(length[rest] - done, 8)]
        hashes[rest] = mix64(hashes[rest] * np.uint64(3) + part)
        done += 8
        rest = rest[length[rest] > done]
    counts = np.diff(np.append(np.searchsorted(start, units), len(start)))
    return hashes, counts, per_text


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` neighbouring words of a text, and their number per text.

    A text of fewer words has one shingle, of all its words; one without words has none.
    """
    ends = np.cumsum(counts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), made)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made) + (ends - counts)[owner]
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    short = np.flatnonzero(counts[owner] < size)
    out = padded[first]
    for k in range(1, size):
        word = padded[first + k]
        if len(short):
            word[short[first[short] + k >= ends[owner[short]]]] = 0
        out = out * np.uint64(0x9E3779B97F4A7C15) + word
    return mix64(out), made


def damp_repeats(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of each text, one that occurs n times kept 1 + log2(n) times, rounded down.

    Only the 1st, 2nd, 4th, 8th, ... occurrence stays, so one passage that
    repeats does not outweigh the rest of its text.  Terms are hashed anew.
    """
    texts = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((texts << np.uint64(44)) | (hashes >> np.uint64(20)))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    uses = np.diff(np.append(starts, len(keys)))
    place = np.arange(len(keys)) - np.repeat(starts, uses) + 1
    keys = keys[place & (place - 1) == 0]
    return mix64(keys & np.uint64((1 << 44) - 1)), np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=len(counts))


def number_repeats(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The terms of each text in another order, hashed anew so that repeats of a term differ.

    Two texts share the n-th occurrence of a term if it occurs n times in both.
    """
    texts = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((texts << np.uint64(44)) | (hashes >> np.uint64(20)))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    place = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return mix64((keys & np.uint64((1 << 44) - 1)) + (place.astype(np.uint64) << np.uint64(44)))


def least_run_keys(hashes: np.ndarray, counts: np.ndarray, keys: int, size: int) -> np.ndarray:
    """(texts, keys) 32-bit minhash keys: the run of ``size`` words that starts with the least word in a random order.

    Runs go round the end of a text, so each word starts one.  Two texts agree
    in a key if the least of all their words starts the same run in both.
    Texts without words get zeros.
    """
    out = np.zeros((len(counts), keys), dtype=np.uint32)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    ends, length = np.repeat(np.cumsum(counts), counts), np.repeat(counts, counts)
    runs, at = hashes, np.arange(len(hashes))
    for _ in range(size - 1):
        at = at + 1
        at = np.where(at == ends, at - length, at)
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[at]
    runs = mix64(runs) >> np.uint64(32)
    starts = (np.cumsum(counts) - counts)[filled]
    # The upper half of a number orders the words, the lower half brings the run along.
    upper = np.uint64(0xFFFFFFFF00000000)
    for key, order in enumerate(mix64(np.arange(1, keys + 1, dtype=np.uint64)) | np.uint64(1)):
        out[filled, key] = np.minimum.reduceat((hashes * order) & upper | runs, starts) & ~upper
    return out


def sign_fingerprints(hashes: np.ndarray, counts: np.ndarray, bits: int = 64) -> np.ndarray:
    """SimHash of each text: (texts, bits / 64) unsigned integers.

    Every term votes on every bit by the bits of its hash, a repeated term
    once for each occurrence; a bit is set when more than half of the votes
    are for it.  Texts without terms get zeros.

    Votes are added in eight 8-bit lanes of one integer, so runs of up to 255
    terms are summed at once before they are widened.
    """
    out = np.zeros((len(counts), bits // 64), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    counts = counts[filled]
    runs = -(-counts // _LANE_LIMIT)
    run_owner = np.repeat(np.arange(len(counts)), runs)
    run_first = np.cumsum(runs) - runs
    starts = (np.cumsum(counts) - counts)[run_owner] + (np.arange(len(run_owner)) - run_first[run_owner]) * _LANE_LIMIT
    # Most texts are one run, whose lanes are compared as they are.
    half = (np.minimum(counts, _LANE_LIMIT) // 2).astype(np.uint8)[:, None]
    long = np.flatnonzero(runs > 1)
    long_runs, long_first = np.flatnonzero(runs[run_owner] > 1), np.cumsum(runs[long]) - runs[long]
    for part in range(bits // 64):
        terms = hashes if part == 0 else mix64(hashes + np.uint64(part * 0xD1B54A32D192ED03 % 2**64))
        won = np.zeros(len(counts), dtype=np.uint64)
        for k in range(8):
            lanes = np.add.reduceat((terms >> np.uint64(k)) & _LANES, starts).view(np.uint8).reshape(-1, 8)
            most = lanes[run_first] > half
            if len(long):
                most[long] = np.add.reduceat(lanes[long_runs].astype(np.int64), long_first, axis=0) > counts[long, None] // 2
            won |= most.view(np.uint64).ravel() << np.uint64(k)
        out[filled, part] = won
    return out
