"""Star schema logic shared by the Chicago and Dallas feeds."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starplate.functions.keys import hash_key, unpack_key
from starplate.operators.cleanse import (
    distinct_rows,
    pack_keys,
    reject_when,
    with_fingerprint,
)
from starplate.operators.dimensions import (
    date_dimension,
    distinct_values,
    with_sequence_key,
)
from starplate.operators.joins import dictionary_encoded_join, lookup
from starplate.operators.quality import Rules, expect_or_drop, get_quarantined_rows
from starplate.operators.repeats import count_occurrences, deduplicate_rows
from starplate.operators.reshape import COPIES, count_copies, expand_copies
from starplate.session import materialize
from starplate.sources.feeds import Feed
from starplate.sources.warehouse import Tags

Transform = Callable[[DataFrame], DataFrame]

# Dimensions referenced by the fact table, in ``StarSchema.fact`` argument order.
FACT_DIMENSIONS = ("restaurant", "date", "inspection_type")


@dataclass(frozen=True)
class StarSchema:
    """Transformations and table names for one feed's silver table, four dimensions, fact and bridge."""

    feed: Feed

    # Bronze to silver. Rows that are identical after ``standardize`` are duplicates.
    standardize: Transform
    derive: Transform
    implausible: str
    rules: Rules
    silver_tags: Tags

    # Silver to gold. Both mappings map silver column names to restaurant dimension column names.
    restaurant_key: Callable[[], Column]
    restaurant_attributes: Mapping[str, str]
    restaurant_lookup: Mapping[str, str]
    dimensions: Mapping[str, Transform]
    fact: Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]

    # The bridge joins ``citations(silver, violations)`` to ``linkable(fact)`` on the join keys in ``link``.
    # Citations are read several times, so a feed materializes them if they are expensive to compute.
    citations: Callable[[DataFrame, DataFrame], DataFrame]
    linkable: Transform
    link: Sequence[str]

    # Silver columns required by the gold tables.
    gold_inputs: Sequence[str]

    @property
    def all_tests(self) -> Rules:
        """All checks a row must pass to reach silver: the plausibility check, then the data quality rules."""
        return {"implausible_score": f"NOT ({self.implausible})", **self.rules}

    def plausible(self, standardized: DataFrame) -> DataFrame:
        """Add derived columns and drop implausible rows before the data quality rules are applied."""
        return reject_when(self.derive(standardized), self.implausible)

    def validate(self, standardized: DataFrame) -> DataFrame:
        """Add derived columns and keep the rows that pass all silver checks."""
        return expect_or_drop(self.plausible(standardized), self.rules)

    def silver(self, bronze: DataFrame) -> DataFrame:
        """Return deduplicated, valid rows.

        Deduplication includes lineage columns, so a record delivered in two files appears twice.
        """
        return self.validate(deduplicate_rows(self.standardize(bronze)))

    def valid_rows(self, bronze: DataFrame) -> DataFrame:
        """Return valid rows without deduplicating, which saves a wide shuffle for jobs that tolerate duplicates."""
        return self.validate(self.standardize(bronze))

    def fingerprinted_rows(self, bronze: DataFrame) -> DataFrame:
        """Return ``valid_rows`` with a row hash that identifies duplicates."""
        return self.validate(with_fingerprint(self.standardize(bronze)))

    def silver_columns(self, bronze: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns`` from every silver row, for jobs that count rows but do not need the long text columns."""
        return distinct_rows(self.fingerprinted_rows(bronze), *columns)

    def quarantine(self, bronze: DataFrame) -> DataFrame:
        """Return the distinct rows rejected from silver, each with all of its failed checks."""
        return deduplicate_rows(
            get_quarantined_rows(self.derive(self.standardize(bronze)), self.all_tests)
        )

    def bridge(
        self, silver: DataFrame, fact: DataFrame, violations: DataFrame
    ) -> DataFrame:
        """Build the fact-to-violation bridge table, with one row per citation and matching fact row."""
        return self.linked(
            materialize(self.counted_citations(silver, violations)), fact
        )

    def linked(self, citation_counts: DataFrame, fact: DataFrame) -> DataFrame:
        """Build the bridge table from materialized ``counted_citations``.

        Duplicate citations and fact rows are pre-aggregated into counts, so each link is hashed once. The join
        is salted when skewed by one inspection or month. Counts are expanded back into rows only at write time.
        High-count links are selected in a second pass over the same shuffle and distributed across all tasks.
        """
        # Duplicate fact rows share a hash, so counts per hash give an upper bound without storing the keys again.
        hash_counts = (
            self.linkable(fact)
            .dropna(subset=list(self.link))
            .groupBy(F.hash("inspection_fact_key"))
            .count()
        )
        max_copies = (citation_counts.agg(F.max("citations")).first()[0] or 0) * (
            hash_counts.agg(F.max("count")).first()[0] or 0
        )
        return expand_copies(
            self.counted_links(citation_counts, self.counted_facts(fact)),
            most=max_copies,
        )

    def counted_links(
        self, citation_counts: DataFrame, fact_counts: DataFrame
    ) -> DataFrame:
        """Join materialized ``counted_citations`` and ``counted_facts`` into bridge rows with a ``copies`` count."""
        links = dictionary_encoded_join(
            citation_counts,
            fact_counts,
            self.link,
            citation_counts.drop(*self.link, "citations").columns,
        )
        links = links.withColumns(
            {key: unpack_key(key) for key in ("inspection_fact_key", "violation_key")}
        )
        link_counts = links.withColumns(
            {
                "inspection_violation_key": bridge_key(),
                COPIES: links.citations * links[COPIES],
            }
        )
        key_columns = ["inspection_violation_key", "inspection_fact_key"]
        return link_counts.select(
            *key_columns,
            *link_counts.drop(*key_columns, *self.link, "citations").columns,
        )

    def counted_citations(self, silver: DataFrame, violations: DataFrame) -> DataFrame:
        """Return each distinct citation with packed keys and its occurrence count in ``citations``."""
        packed_citations = pack_keys(
            self.citations(silver, violations), *self.link, "violation_key"
        )
        return count_occurrences(packed_citations, "citations")

    def counted_facts(self, fact: DataFrame) -> DataFrame:
        """Group fact rows by their packed fact key and ``link`` join keys, with the row count in ``copies``."""
        key_columns = [*self.link, "inspection_fact_key"]
        return count_copies(pack_keys(self.linkable(fact), *key_columns), key_columns)

    @property
    def bronze_table(self) -> str:
        return self.feed.bronze_table

    @property
    def silver_table(self) -> str:
        return f"silver_{self.feed.name}"

    @property
    def quarantine_table(self) -> str:
        return f"{self.feed.name}_quarantine"

    def dimension_table(self, dimension: str) -> str:
        return f"dim_{self.feed.name}_{dimension}"

    @property
    def fact_table(self) -> str:
        return f"fact_{self.feed.name}_inspection"

    @property
    def bridge_table(self) -> str:
        return f"{self.fact_table}_violation"

    @property
    def tables(self) -> list[str]:
        """The names of the eight tables in a refresh, in dependency order."""
        dimension_tables = map(self.dimension_table, self.dimensions)
        return [
            self.bronze_table,
            self.silver_table,
            *dimension_tables,
            self.fact_table,
            self.bridge_table,
        ]


def dim_date(silver: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per distinct inspection date."""
    return date_dimension(silver, "inspection_date")


def dim_type(silver: DataFrame) -> DataFrame:
    """Build the inspection type dimension with surrogate keys in name order. A new type can change existing keys."""
    type_names = distinct_values(silver, "inspection_type", "inspection_type_name")
    return with_sequence_key(type_names, ["inspection_type_name"], "inspection_type_sk")


def with_date_key(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Look up each row's ``date_key``."""
    return lookup(rows, dates, {"inspection_date": "full_date"}, ["date_key"])


def with_type_key(rows: DataFrame, types: DataFrame, how: str = "inner") -> DataFrame:
    """Look up each row's ``inspection_type_sk``."""
    return lookup(
        rows,
        types,
        {"inspection_type": "inspection_type_name"},
        ["inspection_type_sk"],
        how,
    )


def bridge_key() -> Column:
    """Return the bridge key, a hash of the inspection fact key and violation key."""
    return hash_key(["inspection_fact_key", "violation_key"], "||")
