"""Compare generic operators with brute-force results on skewed keys, dense clusters and long graph chains."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    collect_list,
    levenshtein,
    sort_array,
    spark_partition_id,
)
from starplate.operators.cleanse import distinct_rows, with_fingerprint
from starplate.operators.components import connected_components
from starplate.operators.dimensions import with_sequence_key
from starplate.operators.joins import as_of_join, skew_join
from starplate.operators.quality import (
    at_most,
    expect_or_drop,
    expectation_report,
    not_null,
    get_quarantined_rows,
)
from starplate.operators.reshape import expand_copies
from starplate.operators.similarity import find_similar_texts
from starplate.operators.spatial import EARTH_RADIUS_METRES, sum_weights_within_radius
from tests.compare import as_tuples, assert_same_rows
from tests.rows import table


def largest_partition_share(df):
    partition_sizes = Counter(as_tuples(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_null_result_fails_expectation_unless_null_passes_is_set(spark):
    scores_df = table(spark, [(5,), (11,), (None,)], score="int")
    rules = {"present": not_null("score"), "in_range": at_most("score", 10)}
    assert_same_rows(expect_or_drop(scores_df, {"in_range": rules["in_range"]}), [(5,)])
    assert_same_rows(
        expect_or_drop(scores_df, {"in_range": rules["in_range"]}, null_passes=True),
        [(5,), (None,)],
    )
    assert_same_rows(
        get_quarantined_rows(scores_df, rules),
        [(11, ["in_range"]), (None, ["present", "in_range"])],
    )
    assert_same_rows(
        expectation_report(scores_df, rules), [("present", 2, 1), ("in_range", 1, 2)]
    )


def test_fingerprint_deduplication_matches_distinct(spark):
    texts = [None, "", "null", ",", '","', "\x00", "1", "-1"]
    values = [
        (a, b, x) for a in texts for b in texts for x in (0.0, -0.0, math.nan, None)
    ]
    df = table(spark, values * 2, a="string", b="string", x="double")
    assert_same_rows(
        distinct_rows(with_fingerprint(df), "a"), df.distinct().select("a")
    )


def test_fingerprints_distinguish_null_positions(spark):
    diagonal_df = spark.range(70).selectExpr(
        *(f"if(id = {slot}, 'x', NULL) AS slot_{slot}" for slot in range(70))
    )
    assert distinct_rows(with_fingerprint(diagonal_df)).count() == 70


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, without_broadcast, how):
    keys = [1] * 60 + [2] * 30 + [None] * 30 + list(range(3, 30))
    left_df = table(
        spark,
        [(key, number) for number, key in enumerate(keys)],
        key="int",
        number="int",
    )
    right_df = table(
        spark,
        [(key, "x") for key in (1, 1, None, 4, 5, 99)],
        key="bigint",
        label="string",
    )
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_salting_supports_map_columns(spark, without_broadcast):
    df = spark.range(100).selectExpr("0L AS key", "id", "map('id', id) AS attributes")
    assert skew_join(df, spark.range(1).toDF("key"), ["key"]).count() == 100


def test_skew_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(20_000).selectExpr("id", "if(id % 10 > 0, 0, id) AS key")
    assert (
        largest_partition_share(
            skew_join(skewed_df, session.range(20_000).toDF("key"), ["key"])
        )
        < 0.4
    )


def test_sequence_keys_are_ordered_and_contiguous_for_large_input(
    spark, without_broadcast
):
    names_df = spark.range(5000).selectExpr("md5(string(id)) AS name")
    expected = enumerate(sorted(name for (name,) in as_tuples(names_df)), start=1)
    assert_same_rows(with_sequence_key(names_df, ["name"], "number"), expected)


def test_as_of_join_selects_effective_version(spark):
    history = [(1, 10, "a"), (1, 20, None), (2, 5, "b"), (None, 1, "c")]
    versions_df = table(spark, history, key="int", start="int", label="string")
    expected = {
        (1, 9): None,
        (1, 10): 10,
        (1, 19): 10,
        (1, 20): 20,
        (1, None): None,
        (3, 10): None,
        (None, 10): None,
    }
    joined_df = as_of_join(
        table(spark, [*expected] * 2, key="int", day="int"),
        versions_df,
        "key",
        "day",
        "start",
    )
    assert_same_rows(
        joined_df,
        [(*row, start, "a" if start == 10 else None) for row, start in expected.items()]
        * 2,
    )


def test_expand_copies_spreads_high_count_row_across_partitions(spark):
    counts_df = table(
        spark, [("hot", 5003), ("even", 20), ("one", 1)], name="string", copies="bigint"
    )
    expanded_df = expand_copies(counts_df, chunk=10)
    assert_same_rows(
        expanded_df.groupBy("name").count(), [("hot", 5003), ("even", 20), ("one", 1)]
    )
    assert largest_partition_share(expanded_df) < 0.4


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(301, 700)),
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    components = [set(chain), set(range(300, 700)), {800}, {801, 802}, {900}]
    nodes_df = table(
        spark,
        [(node,) for component in components for node in component],
        node="bigint",
    )
    labelled_df = connected_components(
        nodes_df, table(spark, edges, a="bigint", b="bigint")
    )
    result_df = (
        labelled_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_same_rows(result_df, [(sorted(component),) for component in components])


def test_radius_sums_handle_dense_cluster_pole_and_antimeridian(spark):
    rng = random.Random(6)
    points = [
        (41.88 + rng.gauss(0, 0.002), -87.63 + rng.gauss(0, 0.002), rng.randrange(3))
        for _ in range(400)
    ]
    points += [(41.88, -87.63, 1)] * 200
    points += [
        (10.0, 179.9995, 1),
        (10.0, -179.9995, 1),
        (89.9995, 0.0, 1),
        (89.9995, 180.0, 1),
    ]

    def haversine_metres(origin, destination):
        (lat1, lon1), (lat2, lon2) = map(math.radians, origin), map(
            math.radians, destination
        )
        hav = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )
        return 2 * EARTH_RADIUS_METRES * math.asin(math.sqrt(hav))

    locations = {point[:2] for point in points}
    expected = [
        (
            *loc,
            sum(
                point[2] for point in points if haversine_metres(loc, point[:2]) <= 250
            ),
        )
        for loc in locations
    ]
    points_df = table(
        spark, points, latitude="double", longitude="double", weight="int"
    )
    assert_same_rows(
        sum_weights_within_radius(points_df, 250, ["weight"], leaf_size=6), expected
    )


@pytest.mark.parametrize("crowd", [1, 1000])
def test_finds_all_pairs_within_edit_distance_two(spark, crowd):
    rng = random.Random(7)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "a", "b", "\U0001f35c"])
                + text[position + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(rng.choices("abc", k=length))
        for length in (0, 1, 2, 4, 7, 12, 62, 64, 66, 300)
    ]
    variants = {
        (block, apply_random_edits(base_text))
        for block in (1, 2)
        for base_text in base_texts
        for _ in range(14)
    }
    texts_df = table(spark, variants, block="int", text="string")
    pairs_df = (
        texts_df.toDF("block", "text_a")
        .join(texts_df.toDF("block", "text_b"), "block")
        .filter("text_a < text_b")
    )
    expected_df = pairs_df.withColumn(
        "distance", levenshtein("text_a", "text_b")
    ).filter("distance <= 2")
    assert_same_rows(find_similar_texts(texts_df, ["block"], crowd), expected_df)
