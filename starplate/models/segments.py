"""Cluster businesses by the types of violations they are cited for."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starplate.functions.sql import exprs
from starplate.operators.dimensions import with_sequence_key
from starplate.operators.joins import skew_join
from starplate.session import materialize, scratch_path, repartition_small_scan

NUM_SEGMENTS = 8
MIN_VIOLATIONS = 5

# Codes map to dimensions round-robin. Beyond this limit they share dimensions, which bounds the centroid size
# without dropping any code.
_DIMENSIONS = 1 << 16
_SEED = 7


def segment_by_violations(
    inspections_df: DataFrame, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster licences with at least ``MIN_VIOLATIONS`` violations by their distribution of violation codes.

    Each licence gets its k-means ``segment`` and its ``distance`` from that segment's centroid.
    """
    citations_df = inspections_df.filter("license IS NOT NULL").selectExpr(
        "license", "explode(codes) AS code"
    )
    counts_df = materialize(citations_df.groupBy("license", "code").count())
    totals_df = counts_df.groupBy("license").agg(F.sum("count").alias("violations"))
    shares_df = skew_join(
        counts_df, totals_df.filter(f"violations >= {MIN_VIOLATIONS}"), ["license"]
    )
    shares_df = materialize(
        shares_df.selectExpr(
            "license", "violations", "code", "count / violations AS share"
        )
    )
    return _with_centroid_distance(
        materialize(
            skew_join(
                shares_df, materialize(_assign_clusters(shares_df, k)), ["license"]
            )
        )
    )


def _assign_clusters(shares_df: DataFrame, k: int) -> DataFrame:
    codes_df = materialize(
        with_sequence_key(shares_df.select("code").distinct(), ["code"], "number")
    )
    size = min(codes_df.count(), _DIMENSIONS)
    if not size:
        return shares_df.selectExpr("license", "0 AS segment")
    cells_df = skew_join(shares_df, codes_df, ["code"]).groupBy(
        "license", expr(f"int(number % {size}) AS dimension")
    )
    cells_df = cells_df.agg(F.sum("share").alias("share"))
    profiles_df = cells_df.groupBy("license").agg(
        expr("sort_array(collect_list(struct(dimension, share))) AS cells")
    )
    vectors_df = repartition_small_scan(_to_sparse_vectors(profiles_df, size))
    # Unlike the block solver, the row solver handles having fewer distinct profiles than clusters.
    model = KMeans(
        k=k, predictionCol="segment", solver="row", maxIter=15, tol=1e-3, seed=_SEED
    ).fit(vectors_df)
    return model.transform(vectors_df).drop("features")


def _to_sparse_vectors(profiles_df: DataFrame, size: int) -> DataFrame:
    """Convert profiles to sparse vectors via a Parquet round trip, since Spark SQL has no sparse vector constructor."""
    spark = profiles_df.sparkSession
    path = scratch_path(spark, "vectors")
    vector_expr = f"struct(0Y AS type, {size} AS size, cells.dimension AS indices, cells.share AS values) AS features"
    profiles_df.selectExpr("license", vector_expr).write.parquet(path)
    return spark.read.schema(
        StructType([profiles_df.schema["license"]]).add("features", VectorUDT())
    ).parquet(path)


def _with_centroid_distance(shares_df: DataFrame) -> DataFrame:
    """Compute each licence's Euclidean distance to its segment's exact centroid, which k-means only approximates.

    A licence has rows only for its own codes. Missing codes contribute the remainder of the centroid's squared norm.
    """
    totals_df = materialize(
        shares_df.groupBy("segment", "code").agg(F.sum("share").alias("total"))
    )
    # Each profile sums to one, so a segment's totals sum to its member count.
    segment_stats_df = totals_df.groupBy("segment").agg(
        *exprs(
            "rint(sum(total)) AS members",
            "sum(total * total) AS squares",
            "count(*) AS codes",
        )
    )
    centroids_df = skew_join(totals_df, segment_stats_df, ["segment"]).selectExpr(
        "segment",
        "code",
        "codes",
        "total / members AS mean",
        "squares / members / members AS squares",
    )
    missing_squared_norm = (
        "if(count(*) = max(codes), 0, greatest(max(squares) - sum(mean * mean), 0))"
    )
    joined_df = skew_join(shares_df, materialize(centroids_df), ["segment", "code"])
    distance = expr(
        f"sqrt(sum(pow(share - mean, 2)) + {missing_squared_norm}) AS distance"
    )
    return joined_df.groupBy("license", "violations", "segment").agg(distance)
