"""Hashes of the words of many texts at once, computed on their UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; about 60 bytes of memory are used for each.
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
_ASCII_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
#: Letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS_AND_DIGITS = _ASCII_LETTER | ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | (_BYTES >= 128)
#: Everything but ASCII white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: A-Z in lower case.
_FOLD = np.where(_ASCII_LETTER, _BYTES | 32, _BYTES).astype(np.uint64) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins, with the end last; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_pieces(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``most_bytes``; a longer text is a run of its own."""
    _, offsets = utf8(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most_bytes, side="right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(
    texts: pa.Array, letters: np.ndarray = LETTERS_AND_DIGITS, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and the index of each text's first word, with the end last.

    A word is a longest run of bytes that ``letters`` marks.  With ``stem``,
    only so many bytes at the start of each word are hashed.
    """
    data, offsets = utf8(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    low = 0
    while low < len(data):
        high = min(low + CHUNK_BYTES, len(data))
        while high < len(data) and letters[data[high]]:  # never cut a word
            ahead = np.flatnonzero(~letters[data[high : high + 4096]])
            high = min(high + (int(ahead[0]) if len(ahead) else 4096), len(data))
        part = data[low:high]
        inside = letters[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        first[begins] = inside[begins]
        start = np.flatnonzero(first)
        if len(start):
            at = np.flatnonzero(inside)
            place = at - start[np.cumsum(first)[at] - 1]
            if stem is not None:
                at, place = at[place < stem], place[place < stem]
            powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
            hashes.append(mix(np.add.reduceat(powers[place] * _FOLD[part[at]], np.flatnonzero(first[at]))))
            starts.append(start + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
