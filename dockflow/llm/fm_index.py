"""An FM-index over word ids that lists all phrases of a text up to a given length."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Phrases(NamedTuple):
    """Distinct phrases of one length."""

    #: Word ids, one row per phrase.
    words: np.ndarray
    #: Occurrences.
    count: np.ndarray
    #: The word before all occurrences; 0 if they differ or one has none.
    left: np.ndarray
    #: The word after all occurrences; 0 if they differ or one has none.
    right: np.ndarray


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text``, read as a ring, sorted by the ``depth`` words that begin there."""
    rank, known = text.astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        rank = rank * (rank.max() + 1) + np.roll(rank, -step)
        rank = np.unique(rank, return_inverse=True)[1].reshape(-1)
        known += step
    return np.argsort(rank, kind="stable").astype(np.int32)


def _runs(values: np.ndarray) -> np.ndarray:
    """Number of the run of equal neighbours that each value lies in."""
    return np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]), dtype=np.int32)


def phrases(text: np.ndarray, longest: int, begins: np.ndarray | None = None) -> Iterator[Phrases]:
    """The phrases of 2 to ``longest`` words in ``text``, by length.

    ``text`` holds word ids from 1; 0 is a break that no phrase crosses, and the
    text must have one.  ``begins`` marks the places where phrases of three or more
    words may begin, alike for equal sequences of three; phrases that hold another
    sequence of three are left out.  Two indexes are searched together: one of the text,
    whose transform holds the word before each suffix, and one of the text read
    backwards, whose transform holds the word after.  A phrase is a stretch of
    equal size in each.  One step puts a word before every phrase at once: sorted
    by that word, the entries of a stretch fall into the stretches of the longer
    phrases.  Contexts are sorted by ``longest - 1`` words, as deep as any step
    looks.
    """
    order = suffix_order(text, longest - 1)
    before = text[order - 1]
    backwards = text[::-1]
    after = backwards[suffix_order(backwards, longest - 1) - 1]
    before_run, after_run = _runs(before), _runs(after)
    extend = np.argsort(before, kind="stable").astype(np.int32)
    word, position = before[extend], order[extend] - 1
    phrase = np.zeros(len(text), np.int32)  # the phrase in whose stretch each suffix lies, -1 for none
    mirrored = np.zeros(1, np.int64)  # where each phrase's stretch begins in the backward index
    for length in range(1, longest + 1):
        parent = phrase[extend]
        start = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (parent[1:] != parent[:-1])]))
        size = np.diff(np.append(start, len(text)))
        parent, first = parent[start], word[start]
        # In the backward index, the longer phrases share their parent's stretch in the order of the added word.
        by_parent = np.argsort(parent, kind="stable")
        passed = np.cumsum(size[by_parent]) - size[by_parent]
        shared = parent[by_parent]
        heads = np.flatnonzero(np.concatenate([[True], shared[1:] != shared[:-1]]))
        offset = np.empty(len(start), np.int64)
        offset[by_parent] = passed - np.repeat(passed[heads], np.diff(np.append(heads, len(shared))))
        whole = (parent >= 0) & (first > 0)
        if begins is not None and length > 2:
            whole &= begins[position[start]]
        if not whole.any():
            return
        phrase = np.repeat(np.where(whole, np.cumsum(whole, dtype=np.int32) - 1, -1), size)
        start, size, mirrored = start[whole], size[whole], (mirrored[parent] + offset)[whole]
        if length > 1:
            words = text[position[start][:, None] + np.arange(length)]
            if length == longest:  # nothing longer is looked for
                left = right = np.zeros(len(start), text.dtype)
            else:
                left = np.where(before_run[start] == before_run[start + size - 1], before[start], 0)
                right = np.where(after_run[mirrored] == after_run[mirrored + size - 1], after[mirrored], 0)
            yield Phrases(words, size, left, right)
