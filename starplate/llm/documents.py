"""Document keys and helpers for joining per-document findings back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from starplate.functions.sql import quoted
from starplate.operators.repeats import split_by_hash
from starplate.session import broadcasts_disabled

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def digest(text: str) -> Column:
    """Return a 128-bit digest of ``text``."""
    return expr(f"struct(xxhash64(1, {text}) AS high, xxhash64(2, {text}) AS low)")


def document_key() -> Column:
    """Return a non-null join key that identifies a document and sorts by id."""
    return expr("struct(doc_id, xxhash64(text) AS text_hash) AS document")


def with_findings(
    docs_df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack the columns of ``docs_df`` into the ``row`` struct and join ``findings_df`` (one row per ``document``).

    Only duplicates of a document share a join key, and adaptive query execution handles any resulting skew.
    """
    return docs_df.select(document_key(), pack_row(docs_df)).join(
        findings_df, "document", how
    )


def join_findings(
    texts_df: DataFrame, findings_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run an inner, left or left_anti join on ``document`` without shuffling the whole corpus.

    ``findings_df`` must be materialised and have one row per ``document``. Only candidate matches are shuffled,
    and a shuffle hash join with the findings as the build side avoids sorting or spilling any text.
    """
    if broadcasts_disabled(texts_df.sparkSession):
        return texts_df.join(findings_df, "document", how)
    key_hash = "xxhash64(string(document.doc_id), document.text_hash)"
    unmatched_df, candidates_df = split_by_hash(
        texts_df, key_hash, findings_df.selectExpr(key_hash)
    )
    joined_df = candidates_df.join(findings_df.hint("shuffle_hash"), "document", how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``document`` key is not in ``excluded_df``."""
    return with_findings(docs_df, excluded_df.select("document"), "left_anti").select(
        "row.*"
    )


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(quoted, rows.columns)).alias("row")


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``results``, replacing any columns with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )
