"""Corpus queries with production settings. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, octet_length

from starplate.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    quality_rules,
    sharding,
)
from starplate.llm.token_counts import count_tokens

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SHORT_CONTEXT_TOKENS = 512
SHARDS = 40
# Storage overhead per row, in addition to its text.
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain half of a benchmark item, in any order, and report the match locations."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 2 of an earlier line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_lines(docs, line_dedup.find_duplicate_lines(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. A third of the documents are ``held_out`` from model training."""
    held_out = expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1").alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = language_id.train(docs.filter("NOT held_out"))
    return language_id.identify(docs.drop("lang"), model).drop("text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the short context limit."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER)
    over_limit = (col("n_tokens") > SHORT_CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), TOKENIZER, SEQUENCE_TOKENS
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules and host verdict."""
    evaluated = quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards of equal row counts and return a manifest of positions, sizes and checksums."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (
            coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
        ).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, SHARDS).selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard threshold of 0.85 and flag the document to keep in each cluster."""
    clusters = near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")
