"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns, including extra ones. Null ids are treated as ordinary ids, no stage requires
``source`` or ``n_chars``, texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=/shared/checkpoints corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starplate.llm import decontamination, language_id, line_dedup, near_dedup, packing
from starplate.llm.documents import pack_row, unpack_row
from starplate.llm.queries import SEQUENCE_TOKENS, TOKENIZER, read_table
from starplate.llm.working import working_tables
from starplate.session import build_session, tune_partitions_for


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep confidently classified documents.

    Texts that are null or contain no letters are dropped. If there is no usable training data, the remaining
    documents are kept with a warning. Otherwise, documents with a null ``lang`` are classified like any other.
    Duplicate rows are kept or dropped together.
    """
    model = language_id.train(docs)
    if not model.languages:
        warnings.warn(
            "No document has both a language and a text, so none is rejected for its language"
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language_id.filter_by_language(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line and update ``n_chars`` for modified documents.

    Short lines are removed only on an exact match. Documents left blank, such as exact copies of an earlier
    document, are dropped. Duplicate rows and texts that were already null or blank are kept.
    """
    # Carry the text outside the row struct, leaving a placeholder to preserve column order.
    row = pack_row(docs).withField("text", lit("")).alias("row")
    cleaned = line_dedup.remove_lines(
        docs.select("doc_id", "text", row), line_dedup.find_duplicate_lines(docs)
    )
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = expr("if(n_removed = 0, row.n_chars, length(text))")
    return unpack_row(
        cleaned.filter(r"n_removed = 0 OR text RLIKE '\\S'"), **column_updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Texts without words match nothing and are kept. Duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs, threshold=0.8, width=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains at least half of a ``benchmark`` item. Null and empty texts are kept."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. A null or empty text yields a single end token."""
    return packing.pack_documents(docs, TOKENIZER, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to Parquet.

    The packed output remains under ``spark.checkpoint.dir``. Intermediate tables are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with tune_partitions_for(docs), working_tables(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
