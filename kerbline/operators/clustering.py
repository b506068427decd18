"""Exact spatial clustering that avoids enumerating all point pairs in dense regions.

Grid cells are small enough that all points in a cell are within the radius of each other
(Gan and Tao, "DBSCAN Revisited", 2015). Dense cells can therefore be classified by counting, and
clusters are connected components of cells rather than of points.
"""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit

from kerbline.functions import geometry
from kerbline.operators.graph import connected_components
from kerbline.operators.lineage import materialize
from kerbline.operators.skew import salted_join
from kerbline.operators.spatial import join_centres_within

# Ratio of cell side to radius; just under 1 / sqrt(2), so the diagonal is shorter than the radius.
_CELL_SIDE = 0.7
# Offsets to half of the neighbouring cells in range; symmetry covers the other half.
_NEIGHBOUR_OFFSETS = [
    dx * geometry.CELL_STRIDE + dy
    for dx, dy in product(range(-2, 3), repeat=2)
    if (dx, dy) > (0, 0)
]
# Each level splits a subcell 16 by 16. At the last, a subcell is narrower than rounding error.
_SPLIT_BITS = 4
_LEVELS = 8
# Width, in radii, of the areas whose cells are merged together first.
_AREA_RADII = 500


def _summarize_subcells(
    points: DataFrame, cell_size: float, level: int, alias: str
) -> DataFrame:
    """Return a struct per non-empty subcell: one point and a bound on its distance to the rest."""
    bits = _SPLIT_BITS * level

    def index_sql(axis: str) -> str:
        return f"floor({axis} / {cell_size}D * {2**bits})"

    parent_sql = ", ".join(
        f"shiftright({axis}, {_SPLIT_BITS}) AS {axis}" for axis in "xy"
    )
    subcell = expr(f"""named_struct(
            'cell', _cell,
            'place', struct(x, y),
            'parent', struct({parent_sql}),
            'lon', min(lon),
            'lat', min_by(lat, lon),
            'spread', hypot(max(lon) - min(lon), max(lat) - min(lat)))""")
    return (
        points.selectExpr(
            "_cell",
            "lon",
            "lat",
            f"{index_sql('lon')} AS x",
            f"{index_sql('lat')} AS y",
        )
        .groupBy("_cell", "x", "y")
        .agg(subcell.alias(alias))
        .select(alias)
    )


def _find_cell_links(points: DataFrame, radius: float) -> DataFrame:
    """Return edges between cells that contain a pair of points at most ``radius`` apart.

    Cells are compared using one representative point per subcell. Two subcells are subdivided only
    when that comparison is inconclusive because their other points could still be within range.
    """
    cell_size = radius * _CELL_SIDE
    distance = geometry.planar_distance("p.lon", "p.lat", "q.lon", "q.lat")
    area = geometry.grid_cell("p.lon", "p.lat", radius * _AREA_RADII)
    pairs = (
        _summarize_subcells(points, cell_size, 1, "p")
        .withColumn("_step", explode(lit(_NEIGHBOUR_OFFSETS)))
        .join(
            _summarize_subcells(points, cell_size, 1, "q").hint("merge"),
            expr("p.cell + _step = q.cell"),
        )
    )
    edges = []
    for next_level in range(2, _LEVELS + 2):
        candidates = materialize(
            pairs.withColumns({"gap": distance, "area": area})
            .filter(f"gap <= {radius}D + p.spread + q.spread")
            .selectExpr(
                "p.cell AS a",
                "q.cell AS b",
                "p.place AS at_a",
                "q.place AS at_b",
                "area",
                "gap",
            )
        )
        edges.append(candidates.filter(f"gap <= {radius}D").select("a", "b", "area"))
        unresolved = candidates.filter(f"gap > {radius}D").join(
            edges[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        pairs = unresolved.join(
            _summarize_subcells(points, cell_size, next_level, "p"),
            expr("at_a = p.parent"),
        )
        pairs = pairs.join(
            _summarize_subcells(points, cell_size, next_level, "q"),
            expr("at_b = q.parent"),
        )
    return reduce(DataFrame.unionByName, edges)


def _with_grid_cell(points: DataFrame, radius: float) -> DataFrame:
    return points.withColumn(
        "_cell", geometry.grid_cell("lon", "lat", radius * _CELL_SIDE)
    )


def cluster_by_distance(points: DataFrame, radius: float) -> DataFrame:
    """Add a connected component id, ``chain``, linking points at most ``radius`` apart."""
    points = materialize(_with_grid_cell(points, radius))
    components = connected_components(_find_cell_links(points, radius)).toDF(
        "_cell", "chain"
    )
    return (
        salted_join(points, components, ["_cell"], points.columns, "left")
        .withColumn("chain", coalesce("chain", "_cell"))
        .drop("_cell")
    )


def cluster_by_density(
    points: DataFrame, radius: float, min_weight: int, key: str, weight_col: str
) -> DataFrame:
    """Run weighted DBSCAN and return the non-noise points with ``cluster_id`` and ``is_core``.

    A point is core if the total weight within ``radius``, including its own, is at least
    ``min_weight``; weights must be at least 1. A cluster's id is the lowest ``key`` of its core
    points, and a border point takes the lowest cluster id among its core neighbours.
    """
    points = materialize(points)
    gridded_points = _with_grid_cell(points, radius)
    dense_cells = (
        gridded_points.groupBy("_cell")
        .agg((F.sum(weight_col) >= min_weight).alias("is_core"))
        .filter("is_core")
    )
    by_cell = salted_join(gridded_points, dense_cells, ["_cell"], [key], "left").drop(
        "_cell"
    )
    # Only sparse cells, each with fewer than min_weight points, still need a neighbour search.
    by_neighbours = (
        join_centres_within(
            points, by_cell.filter("is_core IS NULL").drop("is_core"), radius, [key]
        )
        .groupBy("centre")
        .agg((F.sum(weight_col) >= min_weight).alias("is_core"))
        .select("centre.*", "is_core")
    )
    classified = materialize(by_cell.filter("is_core").unionByName(by_neighbours))

    clustered = materialize(cluster_by_distance(classified.filter("is_core"), radius))
    cluster_ids = clustered.groupBy("chain").agg(F.min(key).alias("cluster_id"))
    core_points = salted_join(clustered, cluster_ids, ["chain"], [key]).drop("chain")
    border_points = (
        join_centres_within(
            core_points, classified.filter("NOT is_core"), radius, [key]
        )
        .groupBy("centre")
        .agg(F.min("cluster_id").alias("cluster_id"))
        .select("centre.*", "cluster_id")
    )
    return core_points.unionByName(border_points)
