"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
all their columns; the last returns token sequences.  ``run`` writes the result
of every stage to shared storage before the next one reads it, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.config import table_path
from dockflow.llm.decontamination import benchmark_passages
from dockflow.llm.language import UNKNOWN, fit_languages, language
from dockflow.llm.packing import pack
from dockflow.llm.shingle_join import near_duplicates
from dockflow.llm.tables import saved, small
from dockflow.llm.toxicity import fit_toxicity, toxicity, wordless_score

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Documents to an Arrow batch.
BATCH_DOCUMENTS = 500
#: Documents with a toxicity score from here on are rejected.
TOXIC_SCORE = 0.3
#: Documents with a smaller share of n-grams known in their best language are rejected as gibberish,
#: unless they have fewer characters than this, too few to tell.
LEAST_LANGUAGE_SCORE, LEAST_JUDGED = 0.2, 20


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, accepts.

    Only its words make a document toxic: one that scores no higher than a text
    without words stays.  So all stay if too few are labelled to learn from.
    """
    weights = fit_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(toxicity(F.col("text"), weights) < max(TOXIC_SCORE, wordless_score(weights) + 1e-9))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with; all of them if it has no labels to learn from.

    Documents without a letter, NULL and empty ones among them, are in no language.
    """
    languages = fit_languages(docs)
    if not languages.languages:
        return docs
    found = language(F.col("text"), languages)
    known = (F.col("_found.score") >= LEAST_LANGUAGE_SCORE) | (F.length("text") < LEAST_JUDGED)
    return docs.withColumn("_found", found).where((F.col("_found.lang") != UNKNOWN) & known).drop("_found")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates.

    Documents without words are like no other and stay; of rows that share a
    doc_id all stay or none.
    """
    copies = saved(near_duplicates(docs).where("doc_id != component_id").select("doc_id"), "pipeline_copies")
    return docs.join(small(copies), "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item; those without words repeat none."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    leaks = saved(benchmark_passages(docs, benchmark).select("doc_id").distinct(), "pipeline_leaks")
    return docs.join(small(leaks), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 2048 tokens, neighbours on a Hilbert curve side by side; NULL and empty texts are one end token."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), length=2048)


def in_small_batches(stage: Stage) -> Stage:
    """``stage``, with texts passed to Python at most ``BATCH_DOCUMENTS`` at a time.

    Executors buffer a few batches per task outside their heap; with Spark's usual
    10,000 rows, whole documents would fill hundreds of megabytes there.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
        return stage(spark, docs, folder)

    return run_stage


STAGES = [
    ("toxicity", in_small_batches(drop_toxic)),
    ("language", in_small_batches(keep_known_languages)),
    ("near_duplicates", in_small_batches(keep_one_of_each_group)),
    ("benchmark", in_small_batches(drop_benchmark_passages)),
    ("packing", in_small_batches(pack_sequences)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
