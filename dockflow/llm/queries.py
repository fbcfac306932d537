"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns the result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.config import job_dir, table_path
from dockflow.llm.collocations import collocations
from dockflow.llm.decontamination import benchmark_passages
from dockflow.llm.hamming_search import binary_code, nearest_codes
from dockflow.llm.hard_negatives import hard_negatives
from dockflow.llm.language import fit_languages, language
from dockflow.llm.packing import pack
from dockflow.llm.page_text import extract_text
from dockflow.llm.secret_scan import FORMS, find_secrets
from dockflow.llm.sharding import interleaved_shards
from dockflow.llm.shingle_join import near_duplicates
from dockflow.llm.tables import saved
from dockflow.llm.toxicity import fit_toxicity, toxicity
from dockflow.llm.url_rules import judge_urls
from dockflow.llm.warc import read_archives, write_archives

SHARDS = 16
TOXIC_SCORE = 0.3
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table named ``table`` in ``folder``."""
    return spark.read.parquet(table_path(folder, table))


def fold(folds: int) -> Column:
    """Fold of a document, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards that hold the sources in equal proportion."""
    documents = read(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = interleaved_shards(documents, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one label in four is held out of the training to measure the model."""
    documents, held_out = read(spark, folder, "documents"), fold(4) == 2
    weights = fit_toxicity(documents, read(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one document in five is held out of the training to measure the filter."""
    documents, held_out = read(spark, folder, "documents"), fold(5) == 0
    languages = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, folder, "pages"), rules)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; a checksum stands for each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(read(spark, folder, "documents"), tokenizer, length=2048)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and the place."""
    return benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The most frequent length of the arrays in ``column``, the smaller of equally frequent ones; 1 if all are empty or NULL."""
    lengths = vectors.groupBy(F.size(column).alias("length")).count().where("length > 0")
    found = lengths.orderBy(F.desc("count"), "length").first()
    return found["length"] if found else 1


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors whose binary codes are nearest to those of every fiftieth vector, itself included.

    Vectors have the most frequent length of the table; others are left out.
    """
    vectors = read(spark, folder, "embeddings")
    code = binary_code(F.col("embedding"), usual_length(vectors, "embedding")).alias("code")
    codes = saved(vectors.select(F.col("vec_id").alias("id"), code), "embedding_codes")
    return nearest_codes(codes, codes.where("id % 50 = 0").withColumnRenamed("id", "query_id"), k=10)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back: what each record says of its page."""
    archives = job_dir(spark, "archives")
    return read_archives(write_archives(read(spark, folder, "pages"), archives), archives).drop("url", "html")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 leading collocations of each language, of up to five words and at least 100 occurrences."""
    return collocations(read(spark, folder, "documents"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, scored in whole 256ths; one vector in seven counts under the next label, as noise to withstand."""
    vectors = read(spark, folder, "embeddings")
    numbers = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) != float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    typed = vectors.where(finite).select(F.col("vec_id").alias("id"), label.alias("label"), numbers.alias("vector"))
    return hard_negatives(typed, F.col("id") % 50 == 0, usual_length(vectors, "embedding"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known form, a checksum of their places, and the places of all."""

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    checksum = F.sha2(places(of(*FORMS)).cast("binary"), 256).alias("base_sha256")
    return find_secrets(read(spark, folder, "documents")).select("doc_id", *counts, checksum, places(F.col("secrets")).alias("spans"))
