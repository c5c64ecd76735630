"""Words one edit apart, found in a trie over how often each group of letters occurs.

An inserted letter gives a word one more of some group, a deleted letter one
less, and a replaced letter both at most.  So the search walks down the levels
of the trie, one for each group, and may leave the counts of its word by one
surplus and one deficit in all.  Words at the leaves that it reaches are verified.

Words consist of letters of the Latin-1 range.
"""

from __future__ import annotations

import os

import numpy as np

# The levels of the trie.  Frequent letters stand alone and first; other letters make up the last level.
GROUPS = ["e", "t", "a", "n", "o", "i", "s", "r", "h", "l", "d", "u", "cmw", "fgy", "bpv"]
LEVELS = len(GROUPS) + 1
# A subtree is named by the counts of the first levels.
SUBTREE_LEVELS = 3

_LEVEL = np.full(256, len(GROUPS), dtype=np.int64)
for _level, _letters in enumerate(GROUPS):
    _LEVEL[list(_letters.encode())] = _level
_MOST = 250
_LONG = 64
_STEPS = 200_000


def letter_counts(words: list[str]) -> np.ndarray:
    """(words, LEVELS) counts of each group of letters, ``_MOST`` at most."""
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(owner * LEVELS + _LEVEL[letters], minlength=len(words) * LEVELS)
    return np.minimum(counts.reshape(-1, LEVELS), _MOST)


def subtrees_in_reach(counts: np.ndarray) -> list[np.ndarray]:
    """For each word, its own subtree and then the others that hold words one edit apart."""
    units = np.eye(SUBTREE_LEVELS, dtype=np.int64)
    moves = [np.zeros(SUBTREE_LEVELS, dtype=np.int64), *units, *-units, *(a - b for k, a in enumerate(units) for m, b in enumerate(units) if k != m)]
    reached = counts[:, None, :SUBTREE_LEVELS] + np.array(moves)
    names = reached @ (1 << 8 * np.arange(SUBTREE_LEVELS))
    return [row[valid] for row, valid in zip(names, (reached >= 0).all(axis=2))]


class _Trie:
    """The distinct count rows of some words, sorted; a node of level k is a run of rows with the same first k counts."""

    def __init__(self, counts: np.ndarray):
        rows, self.leaf = np.unique(counts, axis=0, return_inverse=True)
        self.order = np.argsort(self.leaf, kind="stable")
        self.words_at = np.append(0, np.cumsum(np.bincount(self.leaf, minlength=len(rows))))
        # For each level: (parent, count) of every node as one sorted number, and where the children of each parent start.
        self.nodes, self.children = [], []
        parent = np.zeros(len(rows), dtype=np.int64)
        for level in range(LEVELS):
            keys, node = np.unique(parent << 8 | rows[:, level], return_inverse=True)
            self.nodes.append(keys)
            self.children.append(np.searchsorted(keys >> 8, np.arange(int(parent.max(initial=0)) + 2)))
            parent = node


def _expand(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, item) for every item of the ranges from ``starts`` to ``stops``."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]


def _leaves_in_reach(asked: _Trie, held: _Trie):
    """Pairs of leaves (of ``asked``, of ``held``) within the budget, depth first in steps of bounded size."""
    root = np.zeros(1, dtype=np.int64)
    stack = [(0, root, root, root, root)]
    while stack:
        level, one, other, surplus, deficit = stack.pop()
        if level == LEVELS:
            yield one, other
            continue
        owner, child = _expand(asked.children[level][one], asked.children[level][one + 1])
        count, found = asked.nodes[level][child] & 255, []
        for change in (-1, 0, 1):
            more, less = surplus[owner] + (change > 0), deficit[owner] + (change < 0)
            wanted = other[owner] << 8 | np.maximum(count + change, 0)
            at = np.minimum(np.searchsorted(held.nodes[level], wanted), len(held.nodes[level]) - 1)
            hit = (held.nodes[level][at] == wanted) & (count + change >= 0) & (more < 2) & (less < 2)
            found.append((child[hit], at[hit], more[hit], less[hit]))
        one, other, surplus, deficit = (np.concatenate(part) for part in zip(*found))
        for low in range(0, len(one), _STEPS):
            cut = slice(low, low + _STEPS)
            stack.append((level + 1, one[cut], other[cut], surplus[cut], deficit[cut]))


def one_edit_apart(left: str, right: str) -> bool:
    """Whether exactly one letter has to be inserted, deleted or replaced to turn one word into the other."""
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    same = len(os.path.commonprefix([left, right]))
    return left[same + (len(left) >= len(right)) :] == right[same + (len(right) >= len(left)) :]


def _verified(words: np.ndarray, sizes: np.ndarray, letters: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the pairs (i, j) are one edit apart; ``letters`` has the first ``_LONG`` of each word."""
    short, long = np.where(sizes[i] <= sizes[j], i, j), np.where(sizes[i] <= sizes[j], j, i)
    one, other = letters[short], letters[long]
    unlike = one != other
    after = np.arange(letters.shape[1]) >= unlike.argmax(axis=1)[:, None]
    shifted = np.concatenate([other[:, 1:], np.zeros((len(other), 1), dtype=np.uint8)], axis=1)
    gap = sizes[long] - sizes[short]
    near = np.where(gap == 0, unlike.sum(axis=1) == 1, (gap == 1) & ~((one != shifted) & after).any(axis=1))
    for k in np.flatnonzero(sizes[long] > _LONG):
        near[k] = one_edit_apart(words[i[k]], words[j[k]])
    return near


def near_words(asked: list[str], held: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (of ``asked``, of ``held``) of all words that are one edit apart."""
    pairs = [(np.zeros(0, dtype=np.int64),) * 2]
    if asked and held:
        words = np.array([*asked, *held], dtype=object)
        sizes = np.array([len(word) for word in words])
        first = np.array([word[:_LONG].encode("latin-1") for word in words], dtype=f"S{_LONG}")
        letters = first.view(np.uint8).reshape(len(words), _LONG)[:, : min(_LONG, sizes.max())]
        one, other = _Trie(letter_counts(asked)), _Trie(letter_counts(held))
        for a, b in _leaves_in_reach(one, other):
            # Every word of the one leaf with every word of the other, again in steps of bounded size.
            leaf, i = _expand(one.words_at[a], one.words_at[a + 1])
            starts, stops = other.words_at[b[leaf]], other.words_at[b[leaf] + 1]
            step = np.cumsum(stops - starts) // _STEPS
            for part in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(step)) + 1):
                owner, j = _expand(starts[part], stops[part])
                i_word, j_word = one.order[i[part][owner]], other.order[j]
                near = _verified(words, sizes, letters, i_word, j_word + len(asked))
                pairs.append((i_word[near], j_word[near]))
    return tuple(np.concatenate(side) for side in zip(*pairs))
