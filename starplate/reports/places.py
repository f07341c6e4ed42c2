"""Geospatial reports on clusters of failed inspections."""

from pyspark.sql import DataFrame

from starplate.functions.sql import exprs
from starplate.operators.components import connected_components
from starplate.operators.joins import skew_join
from starplate.operators.latest import top_row_per_key
from starplate.operators.spatial import sum_weights_within_radius
from starplate.plans.repairs import in_contiguous_us
from starplate.session import materialize

NEIGHBOUR_RADIUS_METRES = 250
CELLS_PER_DEGREE = 500


def count_nearby_failures(
    inspections: DataFrame, radius_metres: float = NEIGHBOUR_RADIUS_METRES
) -> DataFrame:
    """For each license, count the others within the radius and how many of them failed their latest inspection."""
    latest = top_row_per_key(
        inspections.filter("license IS NOT NULL"),
        ["license"],
        ["inspection_date", "inspection_id"],
    )
    businesses = materialize(
        latest.filter(in_contiguous_us()).select(
            "license", "latitude", "longitude", "failed"
        )
    )
    weighted_points = businesses.selectExpr(
        "latitude", "longitude", "1 AS around", "int(failed) AS failed_around"
    )
    totals = sum_weights_within_radius(
        weighted_points, radius_metres, ["around", "failed_around"]
    )
    return skew_join(businesses, totals, ["latitude", "longitude"]).selectExpr(
        "license",
        "failed",
        "around - 1 AS neighbours",
        "failed_around - int(failed) AS failed_neighbours",
    )


def find_failure_hotspots(inspections: DataFrame) -> DataFrame:
    """Find grid cells where multiple restaurants failed and cluster adjacent cells into hotspots."""
    cell_expr = f"struct(int(floor(latitude * {CELLS_PER_DEGREE})) AS y, int(floor(longitude * {CELLS_PER_DEGREE})) AS x)"
    failures = inspections.filter(f"failed AND {in_contiguous_us()}").selectExpr(
        f"{cell_expr} AS node", "restaurant_key"
    )
    cells = failures.groupBy("node").agg(
        *exprs("count(DISTINCT restaurant_key) AS restaurants", "count(*) AS failures")
    )
    hot_cells = materialize(cells.filter("restaurants > 1"))

    # Adjacency is symmetric, so checking four of the eight neighbours finds every edge.
    offsets = ((0, 1), (1, -1), (1, 0), (1, 1))
    neighbours_sql = ", ".join(
        f"struct(node.y + {dy} AS y, node.x + {dx} AS x)" for dy, dx in offsets
    )
    edges = hot_cells.selectExpr(
        "node AS a", f"explode(array({neighbours_sql})) AS b"
    ).join(hot_cells.selectExpr("node AS b"), "b")
    members = materialize(connected_components(hot_cells, edges))
    hotspots = members.groupBy("component").agg(
        *exprs(
            "min(node) AS corner",
            "count(*) AS hotspot_cells",
            "sum(failures) AS hotspot_failures",
        )
    )
    return skew_join(members, hotspots, ["component"]).selectExpr(
        "node.y AS cell_y",
        "node.x AS cell_x",
        "restaurants",
        "failures",
        "corner.y AS hotspot_y",
        "corner.x AS hotspot_x",
        "hotspot_cells",
        "hotspot_failures",
    )
