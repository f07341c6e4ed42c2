"""Audits of join fan-out and row loss in star schema lookups.

The fact and bridge tables are many times larger than silver. Audits that start from bronze avoid
building them in full by counting each side of a join and multiplying the counts.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starplate.functions.sql import exprs, labels_where, literal
from starplate.operators.cleanse import FINGERPRINT, pack_keys, with_fingerprint
from starplate.operators.joins import skew_join, lookup
from starplate.operators.quality import passes_all
from starplate.operators.reshape import COPIES, count_copies, unpivot_slots
from starplate.plans import dallas
from starplate.plans.star import FACT_DIMENSIONS, StarSchema
from starplate.session import materialize, run_concurrently
from starplate.sources.warehouse import Warehouse


def reconcile(star: StarSchema, bronze: DataFrame) -> DataFrame:
    """Reconcile each file from bronze to fact, counting duplicate, rejected, unmatched and fan-out rows."""
    join_keys = list(star.restaurant_lookup)
    stage_sql = f"""CASE WHEN ({star.implausible}) IS NOT FALSE THEN 'implausible'
                     WHEN {passes_all(star.rules)} THEN 'silver' ELSE 'dropped' END AS stage"""
    classified = star.derive(with_fingerprint(star.standardize(bronze))).selectExpr(
        "*", stage_sql
    )
    stage_counts = classified.groupBy("source_file_path", "stage", *join_keys).agg(
        *exprs("count(*) AS landed", f"count(DISTINCT {FINGERPRINT}) AS kept")
    )
    restaurants = star.dimensions["restaurant"](star.valid_rows(bronze))
    match_counts = count_copies(
        restaurants, list(star.restaurant_lookup.values()), "matches"
    )

    def sum_if(amount: str, condition: str) -> str:
        return f"sum(if({condition}, {amount}, 0))"

    is_matched = "stage = 'silver' AND matches IS NOT NULL"
    return (
        lookup(
            materialize(stage_counts),
            match_counts,
            star.restaurant_lookup,
            ["matches"],
            "left",
        )
        .groupBy("source_file_path")
        .agg(
            *exprs(
                "sum(landed) AS bronze_rows",
                "sum(landed - kept) AS duplicate_rows",
                sum_if("kept", "stage = 'implausible'") + " AS implausible_rows",
                sum_if("kept", "stage = 'dropped'") + " AS rule_dropped_rows",
                sum_if("kept", "stage = 'silver'") + " AS silver_rows",
                sum_if("kept", "stage = 'silver' AND matches IS NULL")
                + " AS unmatched_rows",
                sum_if("kept * (matches - 1)", is_matched) + " AS fanout_rows",
                sum_if("kept * matches", is_matched) + " AS fact_rows",
            )
        )
    )


def key_quality(star: StarSchema, bronze: DataFrame) -> DataFrame:
    """Report null and duplicate surrogate keys for each gold table."""
    spark = bronze.sparkSession
    silver = materialize(star.silver(bronze).select(*star.gold_inputs))
    dimension_dfs = run_concurrently(
        spark,
        *(partial(materialize, build(silver)) for build in star.dimensions.values()),
    )
    dimensions = dict(zip(star.dimensions, dimension_dfs))
    facts = materialize(
        star.counted_facts(
            star.fact(silver, *(dimensions[dim_name] for dim_name in FACT_DIMENSIONS))
        )
    )
    bridge_counts = star.counted_links(
        materialize(star.counted_citations(silver, dimensions["violation"])), facts
    )
    tables = {
        **{
            star.dimension_table(dim_name): dimension
            for dim_name, dimension in dimensions.items()
        },
        star.fact_table: facts.select("inspection_fact_key", COPIES),
        star.bridge_table: bridge_counts,
    }
    return reduce(
        DataFrame.union, (_count_keys(name, table) for name, table in tables.items())
    )


def _count_keys(table_name: str, df: DataFrame) -> DataFrame:
    key = df.columns[0]
    return count_copies(pack_keys(df, key), [key]).agg(
        *exprs(
            f"{literal(table_name)} AS table_name",
            f"{literal(key)} AS key_column",
            f"coalesce(sum({COPIES}), 0) AS row_count",
            f"coalesce(sum({COPIES}) FILTER (WHERE {key} IS NULL), 0) AS null_key_rows",
            f"count({key}) AS distinct_keys",
            f"count({key}) FILTER (WHERE {COPIES} > 1) AS repeated_keys",
            f"coalesce(max({COPIES}) FILTER (WHERE {key} IS NOT NULL), 0) AS max_rows_per_key",
        )
    )


def lookup_effects(star: StarSchema, bronze: DataFrame) -> DataFrame:
    """Find restaurants whose fact and silver row counts differ, and list the attributes that vary per key."""
    attributes = star.restaurant_attributes
    join_keys = list(star.restaurant_lookup)
    members = materialize(
        count_copies(
            star.silver_columns(bronze, *attributes), list(attributes), "own_rows"
        )
    )
    key_counts = members.groupBy(*join_keys).agg(expr("sum(own_rows) AS matching_rows"))
    matched = skew_join(members, key_counts, join_keys, "left").withColumn(
        "restaurant_key", star.restaurant_key()
    )
    # Wrap values in a struct so that min and max do not ignore nulls.
    variation_checks = {
        attributes[name]: f"min(struct({name})) != max(struct({name}))"
        for name in attributes
    }
    totals = matched.groupBy("restaurant_key").agg(
        expr("count(*) AS dimension_rows"),
        expr("sum(own_rows) AS silver_rows"),
        expr("coalesce(sum(matching_rows), 0) AS fact_rows"),
        labels_where(dict(sorted(variation_checks.items()))).alias("varying_columns"),
    )
    return totals.filter("fact_rows != silver_rows").selectExpr(
        "* EXCEPT (varying_columns)",
        "if(fact_rows < silver_rows, 'lost', 'multiplied') AS effect",
        "varying_columns",
    )


def find_misattributed_violations(dallas_rows: DataFrame) -> DataFrame:
    """Find violations that the month-based Dallas bridge table links to the wrong inspection or omits.

    The bridge is correct in the common case of a restaurant with one inspection in a month and a matching
    declared month. These cases are identified by key, so violation slots are compared only for the rest.
    """
    key_columns = [*dallas.MONTH_JOIN_KEYS, "inspection_fact_key"]
    keyed = dallas.with_derived_keys(dallas_rows)
    rows = dallas.with_restaurant_month_keys(keyed)
    # A row matches the restaurant dimension if and only if it has an address.
    facts = dallas.in_declared_month(keyed.filter("street_address IS NOT NULL"))
    key_presence = materialize(
        _flag_table_presence(key_columns, in_bridge=facts, cited=rows)
    )
    months = key_presence.groupBy(*dallas.MONTH_JOIN_KEYS).agg(
        expr("count(*) = 1 AND bool_and(in_bridge AND cited) AS sound")
    )
    ambiguous = key_presence.join(
        months.filter("NOT sound"), dallas.MONTH_JOIN_KEYS, "left_semi"
    )
    candidates = materialize(
        key_presence.join(
            ambiguous.select("inspection_fact_key"), "inspection_fact_key", "left_semi"
        )
    )

    candidate_rows = skew_join(
        rows.select(*key_columns, *dallas.SLOT_COLUMNS),
        candidates,
        dallas.MONTH_JOIN_KEYS,
        "left_semi",
    )
    violations = materialize(
        unpivot_slots(
            candidate_rows, dallas.SLOT_COLUMNS, "violation_desc", keep=key_columns
        )
        .drop("slot")
        .distinct()
    )
    monthly_violations = violations.select(
        *dallas.MONTH_JOIN_KEYS, "violation_desc"
    ).distinct()
    links = _flag_table_presence(
        ["inspection_fact_key", "violation_desc"],
        in_bridge=skew_join(
            monthly_violations, candidates.filter("in_bridge"), dallas.MONTH_JOIN_KEYS
        ),
        cited=violations,
    )
    mismatches = links.filter("in_bridge != cited").withColumn(
        "violation_key", dallas.violation_key()
    )
    return mismatches.selectExpr(
        "inspection_fact_key",
        "violation_key",
        "violation_desc",
        "if(cited, 'lost', 'borrowed') AS problem",
    )


def _flag_table_presence(columns: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Return the distinct values of ``columns`` across all tables, with a presence flag for each table."""
    labelled = (
        df.selectExpr(*columns, f"{literal(name)} AS source")
        for name, df in tables.items()
    )
    flags = (f"bool_or(source = {literal(name)}) AS {name}" for name in tables)
    return reduce(DataFrame.union, labelled).groupBy(*columns).agg(*exprs(*flags))


def check_foreign_keys(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Count orphan rows and unreferenced parent keys for each foreign key in a stored star schema.

    A complete refresh leaves no orphans, so any orphans indicate that the tables come from different refreshes.
    """
    foreign_keys = [
        *(
            (star.fact_table, star.dimension_table(dim_name))
            for dim_name in FACT_DIMENSIONS
        ),
        (star.bridge_table, star.fact_table),
        (star.bridge_table, star.dimension_table("violation")),
    ]

    def check_relationship(child_table: str, parent_table: str) -> DataFrame:
        parents = warehouse.read(parent_table)
        key = parents.columns[0]
        children = warehouse.read(child_table).selectExpr(
            f"{key} AS key", "true AS is_child"
        )
        key_stats = (
            pack_keys(children.union(parents.selectExpr(key, "false")), "key")
            .groupBy("key")
            .agg(
                *exprs(
                    "count_if(is_child) AS children",
                    "bool_or(NOT is_child) AS has_parent",
                )
            )
        )
        return key_stats.agg(
            *exprs(
                f"{literal(child_table)} AS table_name",
                f"{literal(key)} AS key_column",
                f"{literal(parent_table)} AS parent_table",
                "coalesce(sum(children), 0) AS row_count",
                "coalesce(sum(children) FILTER (WHERE key IS NULL OR NOT has_parent), 0) AS orphan_rows",
                "count(key) FILTER (WHERE children = 0) AS unused_parent_keys",
            )
        )

    return reduce(
        DataFrame.union, (check_relationship(*tables) for tables in foreign_keys)
    )
