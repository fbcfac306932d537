"""Toxicity scores from a sparse logistic model of hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.tables import saved
from dockflow.llm.words import hash_words, in_pieces

#: Features are hashed into this many weights.
DIMENSIONS = 1 << 20
#: Words also count by their first bytes, since insults inflect.
STEM_BYTES = 6
#: At most about this many labelled texts train the model; they are chosen by hash.
TRAINING_TEXTS = 12_000


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight indexes of words, word stems, word pairs and pairs that skip a word, and the index of the text of each."""
    words, bounds = hash_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found, owner = [words, hash_words(texts, stem=STEM_BYTES)[0]], [text, text]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[gap:] == text[:-gap]
        found.append((words[:-gap] * np.uint64(salt) + words[gap:])[same])
        owner.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(44)).astype(np.int64), np.concatenate(owner)


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, texts in _with_offset(in_pieces(batch["text"])):
            index, owner = _features(texts)
            pairs = np.unique(owner * DIMENSIONS + index)
            bounds = np.searchsorted(pairs // DIMENSIONS, np.arange(len(texts) + 1))
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs % DIMENSIONS, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["order"].slice(low, len(texts)), batch["toxic"].slice(low, len(texts)), sets], ["order", "toxic", "features"])


def _with_offset(pieces: Iterator[pa.Array]) -> Iterator[tuple[int, pa.Array]]:
    low = 0
    for piece in pieces:
        yield low, piece
        low += len(piece)


def ftrl_weights(
    examples: list[tuple[np.ndarray, int]], passes: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.1
) -> np.ndarray:
    """FTRL-proximal weights of a logistic model over sets of feature indexes; the last weight is the bias.

    Every coordinate has a learning rate of its own, which falls with the
    gradients it has seen; the L1 term keeps rarely useful weights at 0.
    """
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weight(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for features, toxic in examples:
            at = np.append(features, DIMENSIONS)
            w = weight(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - toxic
            root = np.sqrt(n[at])
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - root) / alpha * w
    return weight(np.arange(DIMENSIONS + 1))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        values, bounds = batch["features"].flatten().to_numpy(), np.append(0, np.cumsum(batch["features"].value_lengths().to_numpy()))
        examples += [(values[a:b], y) for a, b, y in zip(bounds, bounds[1:], batch["toxic"].to_pylist())]
    if any(not toxic for _, toxic in examples):
        weights = ftrl_weights(examples)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["feature", "weight"])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the toxicity model, learned from ``text`` of ``documents`` and ``toxic`` (0 or 1) of ``labels``.

    About ``TRAINING_TEXTS`` labelled rows are used, chosen by a hash of their
    doc_id, so the training task and its result have a fixed size at any scale;
    the labels alone travel to the texts.  Rows without a label are ignored; a
    document labelled twice counts as toxic if one label says so.  Without any
    text labelled as clean, nothing tells toxic words from others and all
    weights are 0.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    share = min(1.0, TRAINING_TEXTS / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = documents.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = texts.select(F.xxhash64(F.lit(1), "doc_id").alias("order"), "toxic", "text")
    sets = saved(texts.mapInArrow(_feature_sets, "order long, toxic int, features array<int>"), "toxicity_features")
    rows = sets.repartition(1).sortWithinPartitions("order").mapInArrow(_train, "feature long, weight double").collect()
    weights = np.zeros(DIMENSIONS + 1, np.float32)
    for row in rows:
        weights[row["feature"]] = row["weight"]
    return weights


def wordless_score(weights: np.ndarray) -> float:
    """The score of a text without words; 0.5 if nothing was learned."""
    return float(1 / (1 + np.exp(-np.clip(np.float64(weights[DIMENSIONS]), -35, 35))))


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """Probability from 0 to 1 that the whole of ``text`` is toxic; an empty or NULL text gets the score of no words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for piece in in_pieces(texts):
            index, owner = _features(piece)
            useful = weights[index] != 0
            pairs = np.unique(owner[useful] * DIMENSIONS + index[useful])
            total = np.bincount(pairs // DIMENSIONS, weights[pairs % DIMENSIONS], minlength=len(piece)) + weights[DIMENSIONS]
            scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return pa.array(np.concatenate(scores))

    return score(F.lower(text))
