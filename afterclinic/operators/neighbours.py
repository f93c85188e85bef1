"""Exact k-nearest-neighbour search in two dimensions, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    conv,
    greatest,
    inline,
    least,
    lit,
    nth_value,
    row_number,
    struct,
)

from afterclinic.functions.numeric import integer_divide
from afterclinic.operators.joins import join_lookup
from afterclinic.operators.ranks import with_ranks
from afterclinic.sources.workspace import checkpoint

_CURVE_BITS = 31


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, places: int, fanout: int = 16
) -> DataFrame:
    """Find the `places` nearest candidates in each query point's group by Manhattan distance.

    Both inputs have a unique `id`, a non-null `group` and integer coordinates `x` and `y`. The
    result has `id`, `group`, `place` (the 1-based rank), `neighbour` and `distance`. Ties go to the
    lower id. The inputs are read more than once, so they should come from a table or a checkpoint.

    Candidates are sorted along a Z-order curve and packed into a tree of bounding boxes with up to
    `fanout` children each. All queries traverse the tree together, one join per level, and prune a
    box only when `places` known candidates outrank everything in it. The search is exact, yet each
    query visits only a few boxes per level, and the tree has logarithmic depth.
    """
    z_indexed = candidates.withColumn("curve", _z_order(col("x"), col("y")))
    points = checkpoint(
        _rotate(with_ranks(z_indexed, ["group"], "curve", ["id"], repeatable=True))
    )
    max_group_size = points.agg(F.max("group_rows")).first()[0] or 1

    child_size = 1
    while child_size * fanout < max_group_size:
        child_size *= fanout
    no_limit = lit(None).cast("bigint")
    frontier = _rotate(queries).withColumns(
        {"box": lit(0).cast("bigint"), "radius": no_limit}
    )
    while child_size > 1:
        frontier = checkpoint(
            _descend(
                frontier, _build_bounding_boxes(points, child_size, fanout), places
            )
        )
        child_size //= fanout
    nearest = _descend(frontier, _build_bounding_boxes(points, 1, fanout), places)
    return nearest.select("id", "group", "place", "neighbour", "distance")


def _rotate(points: DataFrame) -> DataFrame:
    """Rotate by 45 degrees, so Manhattan distance becomes Chebyshev distance in `u` and `v`."""
    return points.withColumns({"u": col("x") + col("y"), "v": col("x") - col("y")})


def _z_order(x: Column, y: Column) -> Column:
    """Interleave the coordinates' bits. Clamping outliers loosens boxes but keeps results exact."""

    def spread_bits(coordinate: Column) -> Column:
        clamped = least(greatest(coordinate, lit(0)), lit(2**_CURVE_BITS - 1))
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return conv(F.bin(clamped), 4, 10).cast("bigint")

    return spread_bits(x) + 2 * spread_bits(y)


def _build_bounding_boxes(points: DataFrame, child_size: int, fanout: int) -> DataFrame:
    """Return up to `fanout` child boxes per `box_key`, each with its bounds and lowest-id point."""
    bounds = struct(
        *[F.min(axis).alias(f"min_{axis}") for axis in "uv"],
        *[F.max(axis).alias(f"max_{axis}") for axis in "uv"],
    )
    box = integer_divide(col("number"), fanout).alias("box")
    return (
        points.groupBy(
            "group", integer_divide(col("position"), child_size).alias("number")
        )
        .agg(bounds.alias("bounds"), F.min(struct("id", "u", "v")).alias("first"))
        .groupBy(struct("group", box).alias("box_key"))
        .agg(collect_list(struct("number", "bounds", "first")).alias("parts"))
    )


def _descend(frontier: DataFrame, boxes: DataFrame, places: int) -> DataFrame:
    """Expand each query's boxes by one level and prune children that cannot hold a result.

    Each child's lowest-id point is an actual candidate, so the nearest `places` of them give an
    upper bound on the search `radius`. The bound tightens from level to level.
    """
    point_distance = greatest(
        *[F.abs(col(axis) - col(f"first.{axis}")) for axis in "uv"]
    )
    box_distance = greatest(
        lit(0),
        *[col(f"bounds.min_{axis}") - col(axis) for axis in "uv"],
        *[col(axis) - col(f"bounds.max_{axis}") for axis in "uv"],
    )
    rank_window = Window.partitionBy("id").orderBy("distance", "neighbour")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    query_columns = ["id", "group", "u", "v"]
    lower_bound = col("at_best")
    radius = col("radius")
    wins_tiebreak = (lower_bound == radius) & (col("neighbour") <= col("last_placed"))
    return (
        join_lookup(
            frontier.withColumn("box_key", struct("group", "box")), boxes, "box_key"
        )
        .select(*query_columns, radius, inline("parts"))
        .select(
            *query_columns,
            radius,
            col("number").alias("box"),
            col("first.id").alias("neighbour"),
            point_distance.alias("distance"),
            box_distance.alias("at_best"),
        )
        .filter(radius.isNull() | (lower_bound <= radius))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "radius": nth_value("distance", places).over(full_window),
                "last_placed": nth_value("neighbour", places).over(full_window),
            }
        )
        .filter(radius.isNull() | (lower_bound < radius) | wins_tiebreak)
    )
