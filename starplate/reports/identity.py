"""Entity resolution: identify restaurant keys that refer to the same business."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trim

from starplate.functions.sql import exprs
from starplate.functions.text import ascii_upper, normalize_name
from starplate.operators.components import connected_components
from starplate.operators.joins import skew_join
from starplate.operators.similarity import find_similar_texts
from starplate.session import materialize, repartition_across_tasks


def find_name_variants(restaurants: DataFrame) -> DataFrame:
    """Return pairs of keys at the same address whose normalized names are within an edit distance of two.

    Fuzzy matching runs on distinct names, and only the matches are joined back to their restaurant keys.
    """
    blocking_keys = ["feed", "zip", "place"]
    normalized = restaurants.filter("address IS NOT NULL").withColumns(
        {"place": normalize_name("address"), "text": normalize_name("restaurant_name")}
    )
    keyed_names = materialize(
        normalized.selectExpr(
            *blocking_keys,
            "text",
            "struct(restaurant_key, restaurant_name) AS restaurant",
        )
    )
    name_counts = keyed_names.groupBy(*blocking_keys, "text").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        *blocking_keys, "text AS text_a", "text AS text_b", "0 AS distance"
    )
    pairs = materialize(
        find_similar_texts(name_counts.drop("count"), blocking_keys).unionByName(
            exact_matches
        )
    )
    for side in ("a", "b"):
        key_lookup = keyed_names.selectExpr(
            *blocking_keys, f"text AS text_{side}", f"restaurant AS {side}"
        )
        pairs = skew_join(
            repartition_across_tasks(pairs),
            key_lookup,
            [*blocking_keys, f"text_{side}"],
        )
    return pairs.filter("distance > 0 OR a < b").selectExpr(
        "feed",
        "least(a, b).restaurant_key AS key_a",
        "greatest(a, b).restaurant_key AS key_b",
        "least(a, b).restaurant_name AS name_a",
        "greatest(a, b).restaurant_name AS name_b",
        "distance",
    )


def cluster_establishments(restaurants: DataFrame) -> DataFrame:
    """Cluster Chicago restaurant keys that are transitively linked by license or by name and address.

    Restaurant keys that share a match key are linked to their minimum key, which avoids all-pairs edges.
    """
    normalized = restaurants.withColumns(
        {name: trim(ascii_upper(name)) for name in ("dba_name", "address")}
    )
    name_address_expr = "CASE WHEN address IS NOT NULL THEN to_json(struct(dba_name, address, zip_code)) END"
    match_key_expr = (
        f"explode(array(string(license_number), {name_address_expr})) AS trait"
    )
    match_keys = materialize(
        normalized.selectExpr("restaurant_key AS a", match_key_expr).distinct()
    )
    non_null_keys = match_keys.filter("trait IS NOT NULL")
    edges = skew_join(
        non_null_keys,
        non_null_keys.groupBy("trait").agg(expr("min(a) AS b")),
        ["trait"],
    )
    members = materialize(
        connected_components(match_keys.selectExpr("a AS node").distinct(), edges)
    )
    clusters = members.groupBy("component").agg(
        *exprs("min(node) AS establishment_key", "count(*) AS key_count")
    )
    return skew_join(members, clusters, ["component"]).selectExpr(
        "node AS restaurant_key", "establishment_key", "key_count"
    )
