"""Language identification with a Bloom filter that stores, for every character n-gram, the languages that have it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.words import in_pieces, mix, utf8

#: At most about this many texts of each language teach the filter; they are chosen by hash.
TEXTS_PER_LANGUAGE = 3_000
#: The most frequent n-grams kept for each language.
NGRAMS_PER_LANGUAGE = 20_000
#: Slots of the filter, and slots that each n-gram is written to.
SLOTS, HASHES = 1 << 20, 3

UNKNOWN = "und"


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes as integers, and the index of the text of each; ASCII other than letters reads as a space."""
    data, offsets = utf8(texts)
    data = np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, np.uint8(32)).astype(np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    whole = text[3:] == text[:-3]
    return grams[whole], text[3:][whole]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    spread = mix(grams.astype(np.uint64))
    for k in range(HASHES):
        yield ((spread >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class LanguageFilter:
    """``slots`` has a row of language bits for each slot, eight languages to a byte."""

    languages: list[str]
    slots: np.ndarray
    #: The language of texts without a known n-gram.
    commonest: str

    @classmethod
    def of(cls, ngrams: dict[str, np.ndarray], commonest: str = UNKNOWN) -> LanguageFilter:
        """A filter of the n-grams of each language."""
        languages = sorted(ngrams)
        slots = np.zeros(((len(languages) + 7) // 8, SLOTS), np.uint8)
        for i, language in enumerate(languages):
            for at in _slots(ngrams[language]):
                slots[i // 8, at] |= np.uint8(1 << i % 8)
        return cls(languages, slots, commonest)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language has, less the false positives."""
        if not self.languages:
            return np.zeros((len(texts), 0))
        grams, text = _ngrams(texts)
        at = list(_slots(grams))
        counts = np.bincount(text, minlength=len(texts))[:, None]
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        planes = []
        for plane in self.slots:
            held = plane[at[0]]
            for more in at[1:]:
                held = held & plane[more]
            patterns = np.bincount(text * np.int64(256) + held, minlength=len(texts) * 256).reshape(-1, 256)
            false = (np.bincount(plane, minlength=256) @ bits / SLOTS) ** HASHES
            planes.append((patterns @ bits / np.maximum(counts, 1) - false) / np.maximum(1 - false, 1e-9))
        return np.clip(np.hstack(planes)[:, : len(self.languages)], 0, 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        code = languages.indices.to_numpy()
        low = 0
        for texts in in_pieces(batch["text"]):
            grams, text = _ngrams(texts)
            keys, counts = np.unique(code[low + text].astype(np.int64) << 32 | grams, return_counts=True)
            low += len(texts)
            names = languages.dictionary.take(pa.array(keys >> 32))
            yield pa.RecordBatch.from_arrays([names.cast(pa.string()), pa.array(keys & 0xFFFFFFFF), pa.array(counts)], ["lang", "gram", "n"])


def fit_languages(documents: DataFrame) -> LanguageFilter:
    """Learn a filter from ``text`` and ``lang``; rows where either is NULL are ignored.

    At most about ``TEXTS_PER_LANGUAGE`` texts of each language are read, and of
    equal texts only one, so every language keeps some.  An n-gram
    belongs to a language if it is among its ``NGRAMS_PER_LANGUAGE`` most
    frequent ones and at least a tenth as frequent as in any other language:
    passages in a foreign language leave no trace.
    """
    labelled = documents.select("text", "lang", F.xxhash64("text").alias("hash")).dropna()
    distinct = labelled.select("lang", "hash").distinct().groupBy("lang").count()
    counts = {r["lang"]: r["count"] for r in distinct.collect()}
    share = {lang: min(1.0, TEXTS_PER_LANGUAGE / count) for lang, count in counts.items()}
    if not share:
        return LanguageFilter.of({})
    limits = F.create_map(*[F.lit(x) for lang, part in share.items() for x in (lang, int(part * (1 << 30)))])
    chosen = labelled.where(F.pmod("hash", F.lit(1 << 30)) < limits[F.col("lang")]).dropDuplicates(["lang", "hash"])
    counted = chosen.select(F.lower("text").alias("text"), "lang").mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    ranked = counted.withColumn("rate", rate).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    )
    usual = F.col("rate") >= F.max("rate").over(Window.partitionBy("gram")) / 10
    kept = ranked.where(F.col("rank") <= NGRAMS_PER_LANGUAGE).withColumn("usual", usual).where("usual").select("lang", "gram").toPandas()
    return LanguageFilter.of({lang: rows["gram"].to_numpy().astype(np.uint32) for lang, rows in kept.groupby("lang")}, min(counts, key=lambda lang: (-counts[lang], lang)))


def language(text: Column, languages: LanguageFilter) -> Column:
    """``lang`` and ``score`` (0 to 1) of the whole of ``text``; ``und`` and 0 without a letter.

    A text with letters but without a learned n-gram gets the commonest language
    and 0.
    """

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = np.array([*languages.languages, languages.commonest], object), [np.zeros((0, len(languages.languages)))]
        scores += [languages.shares(piece) for piece in in_pieces(texts)]
        shares = np.hstack([np.concatenate(scores), np.full((len(texts), 1), 1e-9)])
        best = shares.argmax(axis=1)
        top = np.where(best == len(names) - 1, 0.0, shares.max(axis=1))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(top)], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), identify(F.concat(F.lit(" "), F.lower(text), F.lit(" ")))).otherwise(unknown)
