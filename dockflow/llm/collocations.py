"""Phrases whose words keep together: collocations of a corpus, for each language."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm import fm_index
from dockflow.llm.tables import saved, small_batches
from dockflow.llm.words import CHUNK_BYTES, in_pieces, mix, utf8

#: Language of documents that state none.
UNDETERMINED = "und"
#: Bits of a filter of frequent words or pairs, as a power of two, and bits to a row on its way to the driver.
FILTER_BITS, BLOCK_BITS = 26, 19
#: Words that are counted or indexed together; about 150 bytes of memory are used for each.
SHARD_WORDS = 1 << 20
#: Words that are filtered together before they join a shard.
STRETCH_WORDS = 1 << 17

#: Score of a cut.  Its products may pass 64 bits; decimals of 38 digits hold them exactly.
SCORE = """
CAST(CAST(1000 * a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(19, 0)) AS DECIMAL(38, 0))
DIV CAST(CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(19, 0)) AS DECIMAL(38, 0))
"""

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_WORD = ~(_BREAK | np.isin(_BYTES, np.frombuffer(b" \t", np.uint8)))
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES | 32, _BYTES).astype(np.uint8)
_FOLD = _LOWER.astype(np.uint64) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a stretch of texts."""

    #: 64-bit hash of the word and its text's language, never 0.
    id: np.ndarray
    #: Whether the word begins a piece, so that no phrase joins it to the one before.
    opens: np.ndarray
    #: First byte and number of bytes in ``data``.
    start: np.ndarray
    size: np.ndarray
    data: np.ndarray
    #: Index of its text.
    text: np.ndarray


def split_words(texts: pa.Array, languages: pa.Array) -> Iterator[Words]:
    """All words of ``texts``, A-Z in lower case, about ``CHUNK_BYTES`` of text at a time.

    Pieces end at ``. , ; : ! ?`` and line ends; within one, words are what
    stands between spaces and tabs.  NULL is an empty text.
    """
    data, offsets = utf8(texts)
    named = languages.fill_null(UNDETERMINED).dictionary_encode()
    salts = b"".join(hashlib.blake2b(name.encode(), digest_size=8).digest() for name in named.dictionary.to_pylist())
    salts = np.frombuffer(salts, np.uint64)[named.indices.to_numpy()]
    low, breaks, piece_before = 0, 0, -1
    while low < len(data):
        high = min(low + CHUNK_BYTES, len(data))
        while high < len(data) and _WORD[data[high]]:  # never cut a word
            ahead = np.flatnonzero(~_WORD[data[high : high + 4096]])
            high = min(high + (int(ahead[0]) if len(ahead) else 4096), len(data))
        part = data[low:high]
        inside = _WORD[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        first[begins] = inside[begins]
        start = np.flatnonzero(first)
        passed = np.cumsum(_BREAK[part]) + breaks
        if len(start):
            at = np.flatnonzero(inside)
            place = at - start[np.cumsum(first)[at] - 1]
            powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
            runs = np.flatnonzero(first[at])
            text = np.searchsorted(offsets, start + low, side="right") - 1
            ids = mix(mix(np.add.reduceat(powers[place] * _FOLD[part[at]], runs)) ^ salts[text])
            piece = passed[start] + text
            opens = np.diff(piece, prepend=piece_before) != 0
            piece_before = piece[-1]
            yield Words(np.maximum(ids, np.uint64(1)), opens, start, np.diff(np.append(runs, len(at))), part, text)
        breaks = passed[-1]
        low = high


def _each_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of every stretch of text: lang, word, id, count."""
    for batch in batches:
        low = 0
        for texts in in_pieces(batch["text"], CHUNK_BYTES):
            languages = batch["lang"].slice(low, len(texts))
            for found in split_words(texts, languages):
                ids, at, counts = np.unique(found.id, return_index=True, return_counts=True)
                lower = _LOWER[found.data].tobytes()
                words = [lower[a : a + n] for a, n in zip(found.start[at].tolist(), found.size[at].tolist())]
                columns = [languages.take(pa.array(found.text[at])), pa.array(words, pa.binary()).cast(pa.string()), pa.array(ids.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "id", "count"])
            low += len(texts)


def joined(words: Sequence[np.ndarray]) -> np.ndarray:
    """Hash of each sequence of words, given as all first words, all second ones and so on."""
    hashed = words[0]
    for more in words[1:]:
        hashed = mix(hashed * _BASE + more)
    return hashed


def sequences(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that begin at each place with as many left."""
    places = max(len(ids) - length + 1, 0)
    return joined([ids[k : k + places] for k in range(length)])


def _frequent_runs(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of the words that pass ``words``, and whether each follows the one before it within a piece."""
    last = False
    for batch in batches:
        low = 0
        for texts in in_pieces(batch["text"], CHUNK_BYTES):
            for found in split_words(texts, batch["lang"].slice(low, len(texts))):
                kept = passes(words, found.id)
                after_kept = np.concatenate([[last], kept[:-1]])
                last = kept[-1]
                yield found.id[kept], (after_kept & ~found.opens)[kept]
            low += len(texts)


def passes(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the filter ``bits`` holds each id; a few others pass too."""
    place = ids >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def sequence_filter(table: DataFrame) -> np.ndarray:
    """Bits that mark the sequences of words in ``table``, a column of ids for each word; 8 MB however many there are.

    Every sequence of the table passes.  As the bits fill up, more others pass,
    which costs work but changes no result.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = joined([column.to_numpy().view(np.uint64) for column in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array(hashed.view(np.int64))], ["id"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch["id"].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            for block in np.unique(place >> np.uint64(BLOCK_BITS)).tolist():
                marks = blocks.setdefault(block, np.zeros(1 << BLOCK_BITS, bool))
                marks[place[place >> np.uint64(BLOCK_BITS) == block] & np.uint64((1 << BLOCK_BITS) - 1)] = True
        packed = [np.packbits(marks, bitorder="little").tobytes() for marks in blocks.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array(packed, pa.binary())], ["block", "bits"])

    bits = np.zeros((1 << FILTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    by_block = table.mapInArrow(join, "id long").repartition(F.shiftrightunsigned("id", 64 - FILTER_BITS + BLOCK_BITS))
    for row in by_block.mapInArrow(pack, "block int, bits binary").collect():
        bits[row["block"]] |= np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _shards(runs: Iterator[tuple[np.ndarray, np.ndarray]], words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs put together until they hold that many ``words``, and cut where a word follows none."""
    held, size = [], 0
    for ids, follows in runs:
        if size >= words and not follows.all():
            cut = int(np.argmin(follows))
            held.append((ids[:cut], follows[:cut]))
            yield tuple(map(np.concatenate, zip(*held)))
            ids, follows, held, size = ids[cut:], follows[cut:], [], 0
        held.append((ids, follows))
        size += len(ids)
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def _only(ids: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of the sequences of ``length`` that begin where ``begins`` says, linked where one holds both."""
    follows = np.zeros(len(ids), bool)
    for k in range(1, length):
        follows[k : k + len(begins)] |= begins
    kept = follows | np.append(follows[1:], False)
    return ids[kept], follows[kept]


def _linked(batches: Iterator[pa.RecordBatch], frequent: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words that longer phrases than those of the filters can be made of, linked where they follow one another.

    ``frequent`` holds a filter of words, one of pairs and so on.
    """
    for ids, follows in _shards(_frequent_runs(batches, frequent[0]), STRETCH_WORDS):
        for length, known in enumerate(frequent[1:], 2):
            begins = passes(known, sequences(ids, length))
            for k in range(1, length):
                begins &= follows[k : k + len(begins)]
            ids, follows = _only(ids, begins[:-1] & begins[1:], length + 1)
        yield ids, follows


def _index_shards(frequent: list[np.ndarray], longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases of each shard longer than those of the filters, with their counts, from an index of what the filters let pass."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, follows in _shards(_linked(batches, frequent), SHARD_WORDS):
            names, known = np.unique(ids, return_inverse=True)
            names = np.concatenate([[np.uint64(0)], names]).view(np.int64)
            text = np.zeros(len(ids) + int((~follows).sum()) + 1, np.int32)  # with a break before each run and at the end
            place = np.arange(len(ids)) + np.cumsum(~follows)
            text[place] = known.reshape(-1) + 1
            begins = None
            if len(frequent) > 2:
                begins = np.zeros(len(text), bool)
                begins[place[:-2]] = passes(frequent[2], sequences(ids, 3))
            del ids, follows, known, place  # the index needs the memory
            for found in fm_index.phrases(text, longest, begins):
                length = found.words.shape[1]
                if length > len(frequent):
                    after_last = [np.zeros(len(found.count), np.int64)] * (longest - length)
                    columns = [*(names[word] for word in found.words.T), *after_last, found.count]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*_places(longest), "count"])

    return emit


def _places(longest: int) -> list[str]:
    return [f"w{k}" for k in range(longest)]


def frequent_phrases(documents: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Words, and phrases of 2 to ``longest`` words, with at least ``least`` occurrences in their language.

    ``documents`` has the columns lang and text.  The words are lang, word, id,
    count and all, the occurrences of all words of the language.  The phrases are
    ids, those of their words, and count.

    A phrase is as frequent only if its words, pairs and triples are.  So the texts
    are read four times: to count words, and to index pairs of frequent words,
    triples of frequent pairs, and longer phrases of frequent triples.  Each phrase
    is counted in one of these passes only.
    """
    counted = documents.mapInArrow(_each_word, "lang string, word string, id long, count long")
    counted = saved(counted.groupBy("lang", "word", "id").agg(F.sum("count").alias("count")), "collocation_words")
    totals = counted.groupBy("lang").agg(F.sum("count").alias("all"))
    words = counted.where(F.col("count") >= least)

    frequent, levels = [sequence_filter(words.select("id"))], []
    for most in sorted({2, min(3, longest), longest}):
        places = _places(most)
        schema = ", ".join(f"{c} long" for c in [*places, "count"])
        found = documents.mapInArrow(_index_shards(list(frequent), most), schema).groupBy(*places)
        found = saved(found.agg(F.sum("count").alias("count")).where(F.col("count") >= least), f"collocation_phrases_{most}")
        levels.append(found.select(F.filter(F.array(*places), lambda x: x != 0).alias("ids"), "count"))
        if most < longest:
            frequent.append(sequence_filter(found.select(*places)))
    return words.join(totals, "lang"), reduce(DataFrame.union, levels)


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words stand together most above chance.

    ``documents`` has the columns lang (NULL counts as ``und``) and text; other
    columns are ignored.  Texts are split as ``split_words`` says; NULL and
    empty ones hold no words, and repeated ones count as often as they occur.
    A phrase has 2 to ``longest`` words and at least ``least`` occurrences, and
    is no part of a longer one that occurs as often.

    Cut in two, a phrase with ``a`` occurrences whose parts have ``l`` and ``r``
    scores ``1000 * a * n / (l * r)``, rounded down, where ``n`` counts all words
    of the language.  Its score is that of the lowest-scoring cut, the first one
    of several.  Returns the first ``top`` of each language by score, occurrences
    and phrase: lang, rank, phrase, a, l, r, n, score.  All counts are exact; words
    are told apart by 64-bit hashes.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    with small_batches(documents.sparkSession):
        words, phrases = frequent_phrases(texts, longest, least)

    counts = phrases.union(words.select(F.array("id"), "count"))
    # What is part of a longer phrase that occurs as often is also part of one that is longer by a word.
    shorter = [F.slice("ids", begin, F.size("ids") - 1) for begin in (1, 2)]
    parts = phrases.where(F.size("ids") > 2).select(F.explode(F.array(*shorter)).alias("ids"), "count")
    cuts = phrases.join(parts, ["ids", "count"], "left_anti").select("ids", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut"))
    cuts = cuts.withColumns({"head": F.slice("ids", 1, F.col("cut")), "tail": F.slice("ids", F.col("cut") + 1, F.size("ids"))})
    cuts = cuts.join(counts.toDF("head", "l"), "head").join(counts.toDF("tail", "r"), "tail")
    cuts = cuts.join(words.select(F.col("id").alias("first"), "lang", F.col("all").alias("n")), F.col("ids")[0] == F.col("first"))
    weakest = cuts.withColumn("score", F.expr(SCORE)).groupBy("lang", "ids").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("at"))
    scored = weakest.select("lang", "ids", "at.*").drop("cut")
    best = [F.desc("score"), F.desc("a")]
    leading = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    leading = saved(leading.drop("rank"), "collocation_leading")
    spelled = leading.select("lang", "ids", F.posexplode("ids").alias("place", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("lang", "ids").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    named = leading.join(spelled, ["lang", "ids"]).withColumn("phrase", F.array_join("words.word", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))
    return named.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
