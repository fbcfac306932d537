"""Hard negatives: vectors of another label that score almost as high as a positive."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.residue_products import exact_products
from dockflow.llm.tables import saved

#: Anchors and vectors that are multiplied at a time.
ANCHOR_ROWS, VECTOR_ROWS = 512, 4096
#: Blocks of vectors that one task multiplies with a block of anchors, where both are shuffled.
BLOCKS_TOGETHER = 64
#: Anchors are sent to every executor if they hold at most so many numbers (128 MB).
BROADCAST_NUMBERS = 1 << 25


def _in_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """The rows of a stored table as arrays of at most ``size``: block, ``name``."""
    numbered = rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"))
    return numbered.groupBy(F.floor(F.col("at") / size).alias("block")).agg(F.collect_list("row").alias(name))


def _meet(anchors: DataFrame, vectors: DataFrame, dimension: int) -> DataFrame:
    """Every block of ``anchors`` beside every block of ``vectors``.

    Few anchors are broadcast.  More are dealt into lanes and the vectors into
    slices; each lane meets each slice in a place of its own.
    """
    anchor_count, vector_count = anchors.count(), vectors.count()
    lanes = max(1, math.ceil(anchor_count / ANCHOR_ROWS))
    slices = max(1, math.ceil(vector_count / VECTOR_ROWS / BLOCKS_TOGETHER))
    few = anchor_count * dimension <= BROADCAST_NUMBERS
    if few:
        lanes = slices = 1

    def dealt(blocks: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other)
        return blocks.select("*", F.pmod(F.xxhash64("block"), F.lit(own_count)).cast("int").alias(own), every).drop("block")

    left = dealt(_in_blocks(anchors, ANCHOR_ROWS, "anchors"), "lane", lanes, "slice", slices)
    right = dealt(_in_blocks(vectors, VECTOR_ROWS, "vectors"), "slice", slices, "lane", lanes)
    return right.join(F.broadcast(left) if few else left, ["lane", "slice"]).select("anchors", "vectors")


def _matrix(rows: pa.StructArray) -> np.ndarray:
    return rows.field("vector").flatten().to_numpy().reshape(len(rows), -1)


def _leading(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, the first ones of equal scores."""
    lowest = np.iinfo(np.int64).min
    open_scores = np.where(allowed, scores, lowest)
    if scores.shape[1] > k:
        least = np.partition(open_scores, -k, axis=1)[:, -k, None]
        above = open_scores > least
        equal = open_scores == least
        allowed = allowed & (above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))))
    return np.nonzero(allowed)


def _positives(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best vectors of each anchor's label in each block."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, vectors, scores in _scored(batches):
            ids, anchor_ids = vectors.field("id").to_numpy(), anchors.field("id").to_numpy()
            same = anchors.field("label").to_numpy()[:, None] == vectors.field("label").to_numpy()
            row, column = _leading(scores, same & (anchor_ids[:, None] != ids), k)
            columns = [anchor_ids[row], ids[column], scores[row, column]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "id", "score"])

    return emit


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.StructArray, pa.StructArray, np.ndarray]]:
    """Anchors, vectors in order of their ids, and the scores of all their pairs."""
    for batch in batches:
        for anchors, vectors in zip(batch["anchors"], batch["vectors"]):
            anchors, vectors = anchors.values, vectors.values
            vectors = vectors.take(pa.array(np.argsort(vectors.field("id").to_numpy())))
            yield anchors, vectors, exact_products(_matrix(anchors), _matrix(vectors))


def _negatives(k: int, low: int, high: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best vectors of each block for each anchor and positive: another label, and a score in the positive's window."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, vectors, scores in _scored(batches):
            ids, anchor_ids = vectors.field("id").to_numpy(), anchors.field("id").to_numpy()
            other = anchors.field("label").to_numpy()[:, None] != vectors.field("label").to_numpy()
            positives = anchors.field("positives")
            counts = positives.value_lengths().to_numpy()
            first = np.cumsum(counts) - counts
            positive_ids, positive_scores = (positives.flatten().field(c).to_numpy() for c in ("id", "score"))
            for place in range(counts.max(initial=0)):
                has = np.flatnonzero(counts > place)
                at = first[has] + place
                bound = positive_scores[at][:, None]
                near = other[has] & (scores[has] * 100 >= low * bound) & (scores[has] * 100 <= high * bound)
                row, column = _leading(scores[has], near, k)
                columns = [anchor_ids[has][row], positive_ids[at][row], positive_scores[at][row], ids[column], scores[has][row, column]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return emit


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows of each key with the highest score, smaller ids first, and their rank."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, dimension: int, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Training triples for each anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has the columns id, label (integers) and vector (``dimension``
    integers); other columns are ignored.  Rows with a NULL or another number of
    components take no part, and of rows with the same id only the smallest does.
    A score is the inner product with the anchor; equal scores go by id.  An
    anchor's positives are the first ``positives`` others of its label.  Each has
    as negatives the first ``negatives`` vectors of other labels that score
    ``low`` to ``high`` percent of it.  Pairs without any return no row.

    All anchors are multiplied with all vectors, block by block, twice: the
    windows are known only once the positives are.
    """
    known = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") == dimension) & ~F.exists("vector", F.isnull))
    columns = F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<int>").alias("vector"))
    known = known.groupBy(F.col("id").cast("long").alias("id")).agg(F.min(columns).alias("row")).select("id", "row.*")
    known = saved(known, "negative_vectors")
    chosen = known.where(is_anchor)
    blocks = max(1, math.ceil(chosen.count() / ANCHOR_ROWS))
    anchors = saved(chosen.repartition(blocks), "negative_anchors")
    best = _meet(anchors, known, dimension).mapInArrow(_positives(positives), "anchor_id long, id long, score long")
    best = _first(best, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = anchors.join(best.withColumnRenamed("anchor_id", "id"), "id")
    anchors = saved(anchors.repartition(blocks), "negative_anchors")
    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    found = _meet(anchors, known, dimension).mapInArrow(_negatives(negatives, low, high), schema)
    found = _first(found, ["anchor_id", "positive_id", "positive_score"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
