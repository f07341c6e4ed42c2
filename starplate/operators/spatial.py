"""Exact fixed-radius aggregation of geographic points."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    cos,
    explode,
    expr,
    floor,
    radians,
    sequence,
    sin,
    sqrt,
)

from starplate.operators.joins import skew_join
from starplate.session import materialize, repartition_across_tasks

EARTH_RADIUS_METRES = 6_371_000

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ["latitude", "longitude"]
# Number of subdivisions per axis when a dense cell is split.
_SLICES = 4
# Below this size, coordinate precision cannot distinguish locations, so further splitting would not help.
_SMALLEST_CELL_METRES = 1e-7


def sum_weights_within_radius(
    points: DataFrame, radius_metres: float, weights: Sequence[str], leaf_size: int = 64
) -> DataFrame:
    """Sum each weight within ``radius_metres`` of each distinct ``latitude`` and ``longitude``, including its own.

    Points are first aggregated by location. Each location then probes the nearby cubic cells of a spatial
    index, where a cell holds either up to ``leaf_size`` locations or subcells. Cells fully inside the radius
    contribute their total, cells fully outside are pruned, and only boundary cells are traversed further.
    This avoids pairwise comparisons within dense clusters while keeping the result exact.
    """
    # Chord length increases with great-circle distance, so comparing chords is exact.
    chord_radius = (
        2 * EARTH_RADIUS_METRES * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES))
    )
    locations = materialize(
        points.groupBy(*_COORDINATE_COLUMNS)
        .agg(*_sum_weights(weights))
        .withColumns(_cartesian_coordinates())
    )
    levels = list(_build_octree_levels(locations, 2 * chord_radius, weights, leaf_size))

    probes = _explode_candidate_cells(
        repartition_across_tasks(locations.drop(*weights)), chord_radius
    )
    partial_sums = []
    distance = _euclidean_norm([expr(f"{axis} - centre_{axis}") for axis in _AXES])
    bounding_radius = col("radius")
    is_inside = distance + bounding_radius <= chord_radius
    is_outside = distance - bounding_radius > chord_radius
    for level in levels:
        candidates = skew_join(probes, level, ["cell"])
        partial_sums.append(
            candidates.filter(is_inside)
            .groupBy(*_COORDINATE_COLUMNS)
            .agg(*_sum_weights(weights))
        )
        if level is not levels[-1]:
            probes = materialize(
                candidates.filter(~is_inside & ~is_outside).selectExpr(
                    *_COORDINATE_COLUMNS, *_AXES, "subcell AS cell"
                )
            )
    return (
        reduce(DataFrame.union, partial_sums)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(*_sum_weights(weights))
    )


def _sum_weights(weights: Sequence[str]) -> list[Column]:
    return [F.sum(weight).alias(weight) for weight in weights]


def _cartesian_coordinates() -> dict[str, Column]:
    """Return Earth-centred coordinates in metres, which need no special handling at the poles or antimeridian."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_METRES * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_METRES * sin(latitude),
    }


def _euclidean_norm(vector: Sequence[Column]) -> Column:
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)


def _grid_cell_id(cell_size: float) -> Column:
    """Return the ID of the cubic grid cell, with edge length ``cell_size``, that contains a location."""
    return concat_ws(",", *(floor(col(axis) / cell_size) for axis in _AXES))


def _explode_candidate_cells(locations: DataFrame, chord_radius: float) -> DataFrame:
    """Pair each location with every top-level ``cell`` that its search bounding box intersects (two per axis)."""
    for axis in _AXES:
        min_index, max_index = (
            floor((col(axis) + offset) / (2 * chord_radius))
            for offset in (-chord_radius, chord_radius)
        )
        locations = locations.withColumn(
            f"cell_{axis}", explode(sequence(min_index, max_index))
        )
    return locations.select(
        *_COORDINATE_COLUMNS,
        *_AXES,
        concat_ws(",", *(f"cell_{axis}" for axis in _AXES)).alias("cell"),
    )


def _build_octree_levels(
    locations: DataFrame, cell_size: float, weights: Sequence[str], leaf_size: int
) -> Iterator[DataFrame]:
    """Yield the entries of each ``cell``, level by level: subcells for a dense cell and locations for a leaf.

    Each entry is a bounding sphere with a centre, a ``radius`` and total weights. A location's radius is zero.
    """
    centre = [
        ((F.min(axis) + F.max(axis)) / 2).alias(f"centre_{axis}") for axis in _AXES
    ]
    bounding_radius = (
        _euclidean_norm([F.max(axis) - F.min(axis) for axis in _AXES]) / 2
    ).alias("radius")
    point_sphere_exprs = [
        *(f"{axis} AS centre_{axis}" for axis in _AXES),
        "0D AS radius",
    ]
    remaining = locations
    while True:
        remaining = remaining.withColumns(
            {
                "cell": _grid_cell_id(cell_size),
                "subcell": _grid_cell_id(cell_size / _SLICES),
            }
        )
        point_entries = remaining.selectExpr(
            "cell", "subcell", *weights, *point_sphere_exprs
        )
        dense_cells = materialize(
            remaining.groupBy("cell").count().filter(f"count > {leaf_size}")
        )
        if cell_size < _SMALLEST_CELL_METRES or dense_cells.isEmpty():
            yield point_entries
            return
        remaining = materialize(
            skew_join(remaining, dense_cells, ["cell"], "left_semi")
        )
        subcells = remaining.groupBy("cell", "subcell").agg(
            *_sum_weights(weights), *centre, bounding_radius
        )
        yield materialize(
            skew_join(point_entries, dense_cells, ["cell"], "left_anti").unionByName(
                subcells
            )
        )
        cell_size /= _SLICES
