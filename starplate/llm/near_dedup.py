"""Near-duplicate document clustering using MinHash LSH and star-graph candidate edges."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    explode,
    expr,
    first,
    min_by,
    monotonically_increasing_id,
    row_number,
    to_json,
)

from starplate.llm.components import merge_components
from starplate.llm.documents import document_key, join_findings, pack_row
from starplate.llm.minhash import band_buckets, band_shape, shingle_sets
from starplate.llm.words import slices
from starplate.llm.working import Store, stored, working_tables
from starplate.operators.joins import skew_join


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, miss_rate: float = 1e-6
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``n_rows`` and the
    ``document`` key. Two documents share an edge if the Jaccard similarity of their ``width``-word shingle sets is
    at least ``threshold``. Every edge is verified against the full sets. ``component_id`` is the minimum ID in the
    component, and that document is marked as ``kept``.

    Identical sets are deduplicated first. Each set in a MinHash bucket is then compared only with the bucket's hub,
    so the candidate count is linear rather than quadratic. This can miss an edge between two members when one does
    not match the hub; an exact search over their differences from the hub recovers those edges. An edge is therefore
    missed only if its endpoints share no bucket, which at the threshold has a probability of about ``miss_rate``.

    Null texts and texts without words have an empty shingle set and no edges. Duplicate rows are treated as one
    document and counted in ``n_rows``. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be over 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    with working_tables(docs.sparkSession) as store:
        signatures = store(_signed(docs, width, *band_shape(threshold, miss_rate)))
        nodes = signatures.filter("n_shingles > 0").groupBy("set_key")
        nodes = nodes.agg(
            F.min("document").alias("document"), first("buckets").alias("buckets")
        )
        nodes = store(nodes.withColumn("node", monotonically_increasing_id()))

        hub_pairs = _assign_hubs(nodes, store)
        candidates = store(
            nodes.join(hub_pairs, "node", "left_semi").select("document", "node")
        )
        shingles = store(_compute_shingles(docs, candidates, width))
        stars = store(_compare_with_hubs(hub_pairs, shingles, ratio))
        hub_edges = stars.filter("linked").selectExpr("node AS a", "hub AS b")
        components = store(
            merge_components(
                shingles.selectExpr("node", "node AS component"), hub_edges, store
            )
        )
        member_edges = store(
            _find_intra_star_edges(
                store(stars.filter("residue IS NOT NULL").join(components, "node")),
                ratio,
                store,
            )
        )
        components = merge_components(components, member_edges, store)

        members = store(
            nodes.select("set_key", "document", "node").join(components, "node")
        )
        canonical_docs = store(
            members.groupBy("component").agg(F.min("document").alias("first"))
        )
        clustered_sets = members.join(canonical_docs, "component").select(
            "set_key", "first"
        )
        canonical_by_set = nodes.join(clustered_sets, "set_key", "left").selectExpr(
            "set_key", "coalesce(first, document) AS first"
        )
        documents = skew_join(
            signatures.drop("buckets"), store(canonical_by_set), ["set_key"], "left"
        )
        documents = documents.groupBy(
            "document", "n_shingles", coalesce("first", "document").alias("first")
        ).count()
        return stored(
            documents.selectExpr(
                "document.doc_id",
                "n_shingles",
                "first.doc_id AS component_id",
                "document = first AS kept",
                "count AS n_rows",
                "document",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return one row of ``docs`` per ``find_near_duplicates`` component, even if the retained row has duplicates."""
    clusters = find_near_duplicates(docs, threshold, width)
    rows = docs.select(document_key(), pack_row(docs))
    deduped = join_findings(
        rows,
        stored(clusters.filter("NOT kept OR n_rows > 1").select("document")),
        "left_anti",
    )
    duplicate_keys = clusters.filter("kept AND n_rows > 1").select("document")
    if not duplicate_keys.isEmpty():
        duplicates = join_findings(rows, duplicate_keys).groupBy("document")
        deduped = deduped.unionByName(
            duplicates.agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduped.select("row.*")


def _signed(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Compute each row's ``document`` key, shingle set size and digest, and LSH bucket for every band."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], width)
            buckets = band_buckets(sets, bands, rows).ravel()
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(sets) + 1) * bands, buckets
                    ),
                }
            )

    texts = docs.select(document_key(), "text")
    key_type = texts.schema["document"].dataType.simpleString()
    return texts.mapInArrow(
        compute_signatures,
        f"document {key_type}, n_shingles long, set_key binary, buckets array<long>",
    )


def _assign_hubs(nodes: DataFrame, store: Store) -> DataFrame:
    """Pair each ``node`` with the ``hub`` of each of its shared buckets.

    ``others`` is true if any bucket that produced the pair has additional members.

    A bucket's hub is the member with the largest total size of shared buckets. In a cluster of variants this is the
    one closest to the original, so the cluster has the same hub in all bands and the fewest members fail to match it.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    # Materialize the bucket sizes so both join sides are plain shuffles and AQE can split a skewed bucket.
    members = members.join(
        store(members.groupBy("bucket").count().filter("count > 1")), "bucket"
    )
    members = store(
        members.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    hubs = store(
        members.groupBy("bucket").agg(expr("max(struct(centrality, node)).node AS hub"))
    )
    return store(
        members.join(hubs, "bucket")
        .groupBy("node", "hub")
        .agg(expr("max(count) > 2 AS others"))
    )


def _compute_shingles(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Recompute full shingle sets for the ``wanted`` nodes, which is cheaper than storing them for every text."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": pa.array(sets, pa.list_(pa.int64())),
                }
            )

    texts = join_findings(docs.select(document_key(), "text"), wanted).select(
        "node", "text"
    )
    return texts.dropDuplicates(["node"]).mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _compare_with_hubs(
    hub_pairs: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Flag whether each ``node`` is ``linked`` to its ``hub``, and compute the inputs to ``_find_intra_star_edges``.

    ``residue`` is the symmetric difference of the two shingle sets. At threshold t, a set that lacks m of the hub's
    h shingles and has n extra shingles has ``distance`` m + tn. It is linked if that is at most the ``slack``,
    (1 - t)h. Both values are scaled to integers.
    """
    pairs = hub_pairs.filter("node != hub")
    for endpoint in ("node", "hub"):
        pairs = pairs.join(
            shingles.selectExpr(f"node AS {endpoint}", f"shingles AS of_{endpoint}"),
            endpoint,
        )
    numerator, denominator = threshold.as_integer_ratio()
    return pairs.selectExpr(
        "node",
        "hub",
        "array_except(of_hub, of_node) AS lacking",
        "array_except(of_node, of_hub) AS added",
        f"{denominator}L * size(lacking) + {numerator}L * size(added) AS distance",
        f"{denominator - numerator}L * size(of_hub) AS slack",
        "distance <= slack AS linked",
        "if(others, concat(lacking, added), NULL) AS residue",
    ).drop("lacking", "added")


def _find_intra_star_edges(
    stars: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return all component pairs (``a``, ``b``) connected by an edge between two members of the same star.

    Two members' full sets meet the threshold t if and only if (1 + t) times the overlap of their residues is at
    least the sum of their distances minus the slack, so text shared by the whole cluster is never compared. With
    residues sorted by ascending shingle frequency, the overlap is bounded by the length of either suffix starting
    at their first shared shingle. This gives each shingle's ``reach``: the maximum hub distance of a possible match.
    Components are paired before their members to avoid comparing a large component with itself.
    """
    weight = sum(threshold.as_integer_ratio())
    join_keys = ["hub", "shingle"]
    postings = stars.select("*", explode("residue").alias("shingle")).drop("residue")
    shingle_stats = postings.groupBy(*join_keys).agg(
        count("*").alias("holders"), expr("min(component) != max(component) AS mixed")
    )
    suffix_length = row_number().over(
        Window.partitionBy("node", "hub").orderBy(desc("holders"), "shingle")
    )
    prefixes = postings.join(
        store(shingle_stats.filter("mixed")), join_keys
    ).withColumn("rest", suffix_length)
    prefixes = prefixes.withColumn(
        "reach", expr(f"{weight}L * rest + slack - distance")
    ).filter("reach > 0")
    prefixes = store(
        prefixes.select(*join_keys, "node", "component", "linked", "distance", "reach")
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in df.columns if name not in join_keys}
        )

    # In each pair, a is farther from the hub. If a were linked to the hub, b would be too, so only unlinked a's matter.
    farther = prefixes.filter("NOT linked")
    nearer = prefixes.filter("reach >= distance")
    bounds = F.max("reach").alias("reach"), F.min("distance").alias("distance")
    within_bounds = "reach_a >= distance_b AND reach_b >= distance_a"
    component_pairs = (
        add_suffix(farther.groupBy(*join_keys, "component").agg(*bounds), "a")
        .join(
            add_suffix(nearer.groupBy(*join_keys, "component").agg(*bounds), "b"),
            join_keys,
        )
        .filter(f"component_a != component_b AND {within_bounds}")
        .select(*join_keys, "component_a", "component_b")
    )
    node_pairs = (
        component_pairs.join(add_suffix(farther, "a"), [*join_keys, "component_a"])
        .join(add_suffix(nearer, "b"), [*join_keys, "component_b"])
        .filter(
            f"{within_bounds} AND (distance_a > distance_b OR distance_a = distance_b AND node_a > node_b)"
        )
        .select("hub", "node_a", "node_b")
        .distinct()
    )
    candidates = node_pairs.join(add_suffix(stars, "a"), ["hub", "node_a"]).join(
        add_suffix(stars, "b"), ["hub", "node_b"]
    )
    is_similar = f"{weight}L * size(array_intersect(residue_a, residue_b)) >= distance_a + distance_b - slack_a"
    return candidates.filter(is_similar).selectExpr(
        "component_a AS a", "component_b AS b"
    )
