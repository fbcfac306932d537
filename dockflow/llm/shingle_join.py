"""Near-duplicate documents: an exact Jaccard join of word shingle sets."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.llm.tables import saved, small
from dockflow.llm.words import NOT_SPACE, hash_words, in_pieces, mix

#: Two documents link when this percentage of their joint shingles is common to both.
SIMILARITY = 80
#: Words of a shingle.
WORDS = 5
#: Counters of shingle frequencies, as a power of two, and counters to a row.
COUNTER_BITS, BLOCK_BITS = 21, 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles.

    Words are whatever stands between ASCII white space, A-Z in lower case.  A
    text with fewer words than a shingle has its whole sequence as one.
    """
    words, bounds = hash_words(texts, NOT_SPACE)
    if len(words) >= WORDS:
        rolling = np.zeros(len(words) - WORDS + 1, np.uint64)
        for k in range(WORDS):
            rolling = rolling * _STEP + words[k : len(words) - WORDS + 1 + k]
        rolling = mix(rolling)
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= WORDS:
            sets.append(np.unique(rolling[begin : end - WORDS + 1]))
        else:
            short = np.uint64(end - begin)
            with np.errstate(over="ignore"):
                for word in words[begin:end]:
                    short = short * _STEP + word
            sets.append(mix(np.array([short]))[: end - begin])
    return sets


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set, and at last this task's counts of documents per counter."""
    names = ["doc_id", "size", "node", "block", "counts"]
    counts = np.zeros(1 << COUNTER_BITS, np.uint32)
    id_type = None
    for batch in batches:
        low, id_type = 0, batch["doc_id"].type
        for texts in in_pieces(batch["text"]):
            sets = shingle_sets(texts)
            sizes = np.array([len(s) for s in sets], np.int32)
            digests = np.array([np.add.reduce(mix(s * _STEP)) for s in sets], np.uint64).view(np.int64)
            np.add.at(counts, (np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)).astype(np.intp), 1)
            nothing = [pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())]
            node = pa.array(digests, mask=sizes == 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, len(sets)), pa.array(sizes), node, *nothing], names)
            low += len(sets)
    blocks = counts.reshape(-1, 1 << BLOCK_BITS)
    used = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
    if len(used):
        packed = pa.array([zlib.compress(blocks[b].tobytes(), 1) for b in used], pa.binary())
        nothing = [pa.nulls(len(used), t) for t in (id_type, pa.int32(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(used), packed], names)


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, packed in zip(batch["block"].to_pylist(), batch["counts"]):
            counts = np.frombuffer(zlib.decompress(packed.as_py()), np.uint32)
            sums[block] = sums.get(block, 0) + counts.astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "counts"])


def _rare_first(measured: DataFrame) -> np.ndarray:
    """Rank of each counter by the documents it counted, over the whole corpus; its size is fixed."""
    counts = np.zeros((1 << COUNTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.int64)
    blocks = measured.where("block IS NOT NULL").select("block", "counts").repartition("block")
    for row in blocks.mapInArrow(_add_blocks, "block int, counts binary").collect():
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return np.unique(counts, return_inverse=True)[1].reshape(-1).astype(np.uint32)


def _prefixes(documents: DataFrame, ranks: np.ndarray) -> DataFrame:
    """The shingles of each set that a similar set must share one of, rare ones first: key, place, size, node."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in in_pieces(batch["text"]):
                keys, sizes, digests = [], [], []
                for s in shingle_sets(texts):
                    if len(s):
                        order = ranks[s >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(64 - COUNTER_BITS)
                        order |= s & np.uint64((1 << 64 - COUNTER_BITS) - 1)
                        length = len(s) - -(-len(s) * SIMILARITY // 100) + 1
                        keys.append(np.sort(np.partition(order, length - 1)[:length]))
                        sizes.append(len(s))
                        digests.append(np.add.reduce(mix(s * _STEP)))
                if keys:
                    lengths = [len(k) for k in keys]
                    place = np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])
                    node = np.repeat(np.array(digests, np.uint64), lengths).view(np.int64)
                    columns = [np.concatenate(keys).view(np.int64), place, np.repeat(np.array(sizes, np.int32), lengths), node]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "place", "size", "node"])

    return documents.select("text").mapInArrow(emit, "key long, place int, size int, node long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and place, those whose key has several nodes, each with the key's first row as its leader."""
    names = ["key", "place", "size", "node", "leader_place", "leader_size", "leader"]
    last = leader = np.full((4, 1), -1, np.int64)  # the row before this batch, and the first row of its key
    begun, alone = False, True  # whether there was such a row, and whether no other node has followed the leader
    for batch in batches:
        rows = np.stack([batch[name].to_numpy().astype(np.int64) for name in names[:4]])
        before = np.hstack([last, rows[:, :-1]])
        last = rows[:, -1:]
        rows, before = (x[:, (rows != before).any(axis=0)] for x in (rows, before))  # copies have equal rows
        if not rows.shape[1]:
            continue
        first = rows[0] != before[0]
        first[0] |= not begun
        begun = True
        leaders = np.hstack([leader, rows[:, first]])
        run = np.cumsum(first)
        follows = rows[3] != leaders[3, run]
        found = np.vstack([rows, leaders[1:, run]])[:, follows]
        runs, at = np.unique(run[follows], return_index=True)
        if len(runs) and runs[0] == 0 and not alone:
            runs = runs[1:]
        heads = leaders[:, runs]
        found = np.hstack([found, np.vstack([heads, heads[1:]])])
        alone = (alone if run[-1] == 0 else True) and not follows[run == run[-1]].any()
        leader = leaders[:, -1:]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names)


def _may_reach(place: Column, size: Column, other_place: Column, other_size: Column) -> Column:
    """Whether two sets can be similar if their first common shingle stands at these places."""
    return F.least(size - place, other_size - other_place) * (100 + SIMILARITY) >= (size + other_size) * SIMILARITY


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar.

    Sets must also share a shingle among the first ones in two more orders, by
    rising and by falling hash, before they are intersected whole.
    """
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))

    def length(side: str) -> Column:
        return F.size(side) - F.ceil(F.size(side) * SIMILARITY / 100).cast("int") + 1

    rising = F.arrays_overlap(F.slice("x", 1, length("x")), F.slice("y", 1, length("y")))
    falling = F.arrays_overlap(F.slice("x", -length("x"), length("x")), F.slice("y", -length("y"), length("y")))
    common = F.size(F.array_intersect("x", "y"))
    joint = F.size("x") + F.size("y") - common
    return pairs.join(left, "a").join(right, "b").where(rising & falling).where(common * 100 >= joint * SIMILARITY).select("a", "b")


def _sets(documents: DataFrame, measured: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole shingle sets of ``nodes``, each read from one of its documents."""
    chosen = measured.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    chosen = small(saved(chosen, "shingle_join_chosen"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for texts in in_pieces(batch["text"]):
                sets = shingle_sets(texts)
                bounds = np.cumsum([0, *map(len, sets)])
                arrays = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["node"].slice(low, len(sets)), arrays], ["node", "shingles"])
                low += len(sets)

    found = documents.select("doc_id", "text").join(chosen, "doc_id").select("node", "text")
    return saved(found.mapInArrow(collect, "node long, shingles array<long>"), "shingle_join_sets")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents by the similarity of their texts: doc_id, n_shingles, component_id.

    A document's set holds its distinct shingles of ``WORDS`` words.  Documents
    link when their sets have a Jaccard similarity of ``SIMILARITY`` percent or
    more; component_id is the smallest doc_id reachable by links.  Documents
    without words (NULL, empty or blank) have no shingles and no links.

    The result is exact.  Equal sets are one node of the graph.  Similar sets
    share one of their first shingles in any common order; here rare shingles
    come first, so passages that many documents share seldom bring them
    together.  For each such shingle all nodes first meet the one where it
    stands foremost, usually the original of a group of copies.  Only nodes
    still unconnected after that meet each other, where the places of the
    shingle leave similarity possible.
    """
    measured = saved(
        documents.select("doc_id", "text").mapInArrow(_measure, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, size int, node long, block int, counts binary"),
        "shingle_join_sizes",
    )
    ranks = _rare_first(measured)
    measured = measured.where("block IS NULL").select("doc_id", "size", "node")
    sorted_prefixes = _prefixes(documents, ranks).repartition("key").sortWithinPartitions("key", "place", "size", "node")
    shared = saved(
        sorted_prefixes.mapInArrow(_shared, "key long, place long, size long, node long, leader_place long, leader_size long, leader long"),
        "shingle_join_shared",
    )
    possible = _may_reach(F.col("place"), F.col("size"), F.col("leader_place"), F.col("leader_size"))
    to_leader = shared.where(F.col("node") != F.col("leader")).where(possible).select(F.col("node").alias("a"), F.col("leader").alias("b"))
    to_leader = saved(to_leader.distinct(), "shingle_join_pairs")
    sets = _sets(documents, measured, shared.select("node").distinct())
    links = saved(_similar(to_leader, sets), "shingle_join_links")
    joined = saved(connected_components(links), "shingle_join_joined")

    members = shared.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = saved(members.select("key", "place", "size", "node", "component"), "shingle_join_members")
    apart = saved(members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key"), "shingle_join_apart")
    members = members.join(apart, "key", "left_semi")
    others = members.select("key", *[F.col(c).alias(f"other_{c}") for c in ("place", "size", "node", "component")])
    meeting = (
        members.join(others, "key")
        .where(F.col("component") < F.col("other_component"))
        .where(_may_reach(F.col("place"), F.col("size"), F.col("other_place"), F.col("other_size")))
        .select(F.col("node").alias("a"), F.col("other_node").alias("b"))
        .distinct()
    )
    meeting = meeting.join(to_leader, ["a", "b"], "left_anti").join(to_leader.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti")
    links = links.union(_similar(saved(meeting, "shingle_join_pairs"), sets))
    joined = saved(connected_components(links), "shingle_join_joined")

    grouped = measured.join(joined, "node", "left").select("doc_id", "size", F.coalesce("component", "node").alias("component"))
    grouped = saved(grouped, "shingle_join_grouped")
    first = saved(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")), "shingle_join_first")
    return grouped.join(first, "component", "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
