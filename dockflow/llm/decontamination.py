"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.tables import saved, small

#: Words of a shingle, and the least similarity of a passage to an item.
WORDS, SIMILARITY = 5, 0.8
#: Fingerprints may differ in this many of their 64 bits; expected at the least similarity are ten.
RADIUS = 20


def _words(text: str) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _shingles(words: str) -> Column:
    """Hashes of all runs of ``WORDS`` words; none if there are fewer."""
    runs = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WORDS)]))
    return F.slice(runs, 1, F.greatest(F.size(words) - WORDS + 1, F.lit(0)))


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the shingles (hash) of each key."""
    votes = [F.sum(F.when(F.getbit("hash", F.lit(b)) == 1, 1).otherwise(-1)).alias(f"bit{b}") for b in range(64)]
    bits = [F.when(F.col(f"bit{b}") > 0, F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0)) for b in range(64)]
    return shingles.groupBy(*keys).agg(*votes).select(*keys, reduce(lambda x, y: x.bitwiseOR(y), bits).alias("fingerprint"))


def _rarest(items: DataFrame) -> DataFrame:
    """So many of each item's shingles, those in the fewest items first, that every similar passage has one: item_id, hash."""
    once = items.select("item_id", "hash").distinct()
    spread = once.groupBy("hash").agg(F.count("*").alias("items"))
    ordered = Window.partitionBy("item_id").orderBy("items", "hash")
    ranked = once.join(spread, "hash").select(
        "item_id", "hash", F.row_number().over(ordered).alias("rank"), F.count("*").over(Window.partitionBy("item_id")).alias("size")
    )
    return ranked.where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-9) + 1).select("item_id", "hash")


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``documents`` that repeat a benchmark item: doc_id, item_id, start (word index), similarity.

    Words are runs of letters and digits, whatever their case.  A passage is a
    window as long as the item, laid so that a shingle of both stands at the same
    place in each; it counts when the Jaccard similarity of the shingles is
    ``SIMILARITY`` or more.  All shingles weigh the same, so wording
    that an item shares with others, or a text listed under several ids, is
    found like any other.  Each document and item gives one row, the most
    similar and then first window.

    A passage as similar as that has at least one of the item's rarest shingles,
    a fifth of them and one more.  These find the items that a document may
    hold, so wording common to many items opens no comparison by itself.  The
    document's windows then meet only those items; fingerprints within
    ``RADIUS`` bits are candidates, and the shingles decide.  A passage at
    exactly the least similarity is missed with a chance of less than 1 in
    1,000, or 1 in 150 for items of five shingles; the chance falls quickly with
    higher similarity.

    NULL texts and texts under ``WORDS`` words hold no passage, and such items
    are never found.  Repeated documents or items count once.
    """
    items = benchmark.select("item_id", F.array_remove(_words("text"), "").alias("words")).where(F.size("words") >= WORDS)
    items = items.select("item_id", F.size("words").alias("length"), F.posexplode(_shingles("words")).alias("place", "hash"))
    items = saved(items.distinct(), "benchmark_shingles")

    def shingled(rows: DataFrame, *more: str) -> DataFrame:
        words = rows.select("doc_id", *more, F.array_remove(_words("text"), "").alias("words"))
        return words.select("doc_id", *more, F.posexplode(_shingles("words")).alias("at", "hash"))

    texts = documents.select("doc_id", "text")
    pairs = shingled(texts).select("doc_id", "hash").join(small(_rarest(items)), "hash").select("doc_id", "item_id").distinct()
    pairs = saved(pairs, "benchmark_pairs")
    suspects = saved(shingled(texts.join(small(pairs.select("doc_id").distinct()), "doc_id", "left_semi")), "benchmark_suspects")
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start")
    windows = suspects.join(pairs, "doc_id").join(small(items), ["item_id", "hash"]).select("doc_id", "item_id", start, "length").distinct()
    windows = saved(windows, "benchmark_windows")
    within = F.explode(F.sequence("start", F.col("start") + F.col("length") - WORDS)).alias("at")
    held = windows.select("doc_id", "start", "length").distinct().select("*", within).join(suspects, ["doc_id", "at"]).drop("at").distinct()
    held = saved(held, "benchmark_window_shingles")
    items = saved(items.select("item_id", "length", "hash").distinct(), "benchmark_items")

    found = _fingerprints(held, ["doc_id", "start", "length"])
    known = _fingerprints(items, ["item_id"]).withColumnRenamed("fingerprint", "known")
    near = windows.join(found, ["doc_id", "start", "length"]).join(small(saved(known, "benchmark_fingerprints")), "item_id")
    near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("known"))) <= RADIUS)
    near = saved(near.select("doc_id", "start", "length", "item_id"), "benchmark_candidates")

    window, item = ["doc_id", "start", "length"], ["item_id"]
    common = near.join(held, window).join(small(items.select("item_id", "hash")), ["item_id", "hash"])
    common = common.groupBy(*window, *item).agg(F.count("*").alias("common"))
    window_size = held.groupBy(*window).agg(F.count("*").alias("window_size"))
    item_size = items.groupBy(*item).agg(F.count("*").alias("item_size"))
    similarity = F.col("common") / (F.col("window_size") + F.col("item_size") - F.col("common"))
    return (
        common.join(window_size, window)
        .join(item_size, item)
        .withColumn("similarity", similarity)
        .where(F.col("similarity") >= SIMILARITY - 1e-9)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best"))
        .select("doc_id", "item_id", "best.start", "best.similarity")
    )
