"""Append-only silver and fact tables, loaded incrementally from bronze.

Duplicates can arrive in any batch, so a watermark cannot safely expire deduplication state.
Batches are deduplicated against the target table instead. Duplicates share a load timestamp, so
each batch is compared only with existing rows from the same loads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starplate.operators.cleanse import FINGERPRINT
from starplate.operators.joins import skew_join
from starplate.operators.latest import find_new_rows
from starplate.plans import chicago, dallas, star
from starplate.session import materialize
from starplate.sources.warehouse import GOLD, SILVER, Warehouse
from starplate.streaming.runner import batch_label, process_available_batches


def filter_new_rows(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    dedup_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return the distinct rows of a batch that are not already in ``table``."""
    if not warehouse.exists(table):
        return batch_df.distinct()
    return find_new_rows(batch_df, warehouse.read(table), "load_dt", dedup_keys)


def append_chicago_silver(
    warehouse: Warehouse, bronze: DataFrame, table: str = "silver_chicago_stream"
) -> DataFrame:
    """Cleanse, validate and deduplicate a stream of Chicago rows, and append them to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            table,
            filter_new_rows(warehouse, table, batch_df),
            batch_label(batch_id),
            SILVER,
        )

    return process_available_batches(
        chicago.STAR.valid_rows(bronze), warehouse, table, write_batch
    )


def append_dallas_facts(
    warehouse: Warehouse, bronze: DataFrame, table: str = "fact_dallas_stream"
) -> DataFrame:
    """Append exactly one fact per silver row from a stream of Dallas rows.

    Each batch is joined to the restaurant and inspection type dimensions as of processing time.
    Rows with no matching dimension record are kept and flagged.
    """
    measures = ["inspection_score", "violation_count", "has_critical_any", "load_dt"]
    keyed_df = dallas.with_derived_keys(
        dallas.STAR.fingerprinted_rows(bronze)
    ).selectExpr(
        FINGERPRINT,
        "inspection_fact_key",
        "restaurant_key",
        "date_key",
        "inspection_type",
        *measures,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        types_df = warehouse.read(dallas.STAR.dimension_table("inspection_type"))
        restaurants_df = warehouse.read(dallas.STAR.dimension_table("restaurant"))
        restaurant_keys_df = restaurants_df.selectExpr(
            "restaurant_key", "true AS known"
        ).distinct()
        enriched_df = star.with_type_key(
            materialize(filter_new_rows(warehouse, table, batch_df, [FINGERPRINT])),
            types_df,
            "left",
        )
        facts_df = skew_join(
            enriched_df, restaurant_keys_df, ["restaurant_key"], "left"
        ).selectExpr(
            FINGERPRINT,
            "inspection_fact_key",
            "restaurant_key",
            "known IS TRUE AS known_restaurant",
            "date_key",
            "inspection_type_sk",
            *measures,
        )
        warehouse.append(table, facts_df, batch_label(batch_id), GOLD)

    return process_available_batches(keyed_df, warehouse, table, write_batch).drop(
        FINGERPRINT
    )
