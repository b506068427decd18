"""Distance joins between points and lines, implemented as equi-joins on a grid index.

Each edge of a line is replicated to every cell within the radius, while each point is assigned only
to its own cell. All candidates for a point are therefore co-located, and choosing among them needs
no further shuffle: points are shuffled once. Cells with many points or many point-edge pairs are
salted. The task count scales with the input, which keeps the number of pairs each task sorts or
groups steady. Large edge sets are shuffled in square blocks of cells and exploded to single cells
only afterwards, so that few copies of an edge are buffered and shuffled.

Points have ``lon`` and ``lat`` columns; all other columns of both sides are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, flatten, inline, posexplode, when

from kerbline.functions import geometry
from kerbline.functions.geometry import EDGE_COLUMNS
from kerbline.operators.dedupe import first_per_key
from kerbline.operators.key_sets import KeySet
from kerbline.operators.lineage import input_bytes, materialize, tasks_for
from kerbline.operators.skew import SALT, salt_join_sides

DISTANCE = "distance_degrees"
# Pairs are partitioned by these columns, so grouping by them plus the point keys needs no shuffle.
PAIR_PARTITION_KEYS = ("_cell", SALT)
# About one city block; finer cells cost more in edge replication than they save in distance checks.
MIN_CELL_DEGREES = 0.001
# For point inputs below this size, such as one batch of a feed, the occupied cells are
# broadcast to prune a much larger edge set before the shuffle.
FEW_POINTS_BYTES = 2**25
# Input per join task: about 100,000 points in Parquet, which produce a million pairs in a city.
TASK_INPUT_BYTES = 2**21
# Side length, in cells, of the square blocks that are assigned to tasks.
CELLS_PER_SIDE = 4
# Tolerance added to the search radius, so that rounding at a cell boundary cannot drop a pair.
_MARGIN = 1e-9
_CELL_ID_SQL = f"_column * {geometry.CELL_STRIDE} + _row AS _cell"


def line_edges(lines: DataFrame) -> DataFrame:
    """Explode the valid WKT in ``geom`` into one row per edge, replacing it with ``EDGE_COLUMNS``.

    Edges are oriented west to east, so a line and its reverse give bit-identical distances.
    """
    is_reversed = "a_lon > b_lon OR (a_lon = b_lon AND a_lat > b_lat)"
    opposites = {"a_lon": "b_lon", "a_lat": "b_lat", "b_lon": "a_lon", "b_lat": "a_lat"}
    return lines.select("*", inline(geometry.edges("geom"))).selectExpr(
        f"* EXCEPT (geom, {', '.join(EDGE_COLUMNS)})",
        *[
            f"if({is_reversed}, {opposite}, {col}) AS {col}"
            for col, opposite in opposites.items()
        ],
    )


def distinct_edges(lines: DataFrame, line_key: str) -> DataFrame:
    """Deduplicate edges for ``nearest_line``, keeping the lowest line key since it wins ties."""
    return first_per_key(line_edges(lines), EDGE_COLUMNS, line_key)


def points_as_edges(points: DataFrame) -> DataFrame:
    """Convert ``lon`` and ``lat`` to zero-length edges, to search for points instead of lines."""
    endpoints = {name: F.col(name.split("_")[1]) for name in EDGE_COLUMNS}
    return points.withColumns(endpoints).drop("lon", "lat")


def _cell_size(radius: float) -> float:
    return max(2 * radius, MIN_CELL_DEGREES)


def _with_point_cell(points: DataFrame, radius: float, size: float) -> DataFrame:
    cell = geometry.grid_cell("lon", "lat", size)
    return points.withColumn(
        "_cell", when(geometry.is_valid_coordinate("lon", "lat", radius), cell)
    )


def _covering_range_sql(
    low: str, high: str, buffer: str, size: float, block: str | None = None
) -> str:
    """Return SQL that generates the grid columns or rows within ``buffer`` of a coordinate range.

    If ``block`` gives a block's column or row index, the output is clipped to that block.
    """
    first = f"floor(({low} - {buffer}) / {size}D)"
    last = f"floor(({high} + {buffer}) / {size}D)"
    if block is None:
        return f"explode(sequence({first}, {last}))"
    first = f"greatest({first}, {block} * {CELLS_PER_SIDE})"
    last = f"least({last}, ({block} + 1) * {CELLS_PER_SIDE} - 1)"
    return f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))"


def _split_cell_id(cell: str) -> tuple[str, str]:
    """Return SQL for the grid column and row of a cell ID, either of which may be negative."""
    half_stride = geometry.CELL_STRIDE // 2
    row = f"(pmod({cell} + {half_stride}, {geometry.CELL_STRIDE}) - {half_stride})"
    return f"(({cell} - {row}) div {geometry.CELL_STRIDE})", row


def _explode_edge_cells(
    edges: DataFrame, radius: float, size: float, block_col: str | None = None
) -> DataFrame:
    """Explode edges to cells per grid column, so a diagonal covers a strip, not its bounding box.

    If ``block_col`` is given, each edge's cells are clipped to the block whose ID it holds.
    """
    buffer = f"{radius + _MARGIN}D"
    block_x, block_y = _split_cell_id(block_col) if block_col else (None, None)

    def interpolate_lat(lon: str) -> str:
        return f"""CASE WHEN {lon} <= a_lon THEN a_lat
                        WHEN {lon} >= b_lon THEN b_lat
                        ELSE a_lat + (b_lat - a_lat) * ({lon} - a_lon) / (b_lon - a_lon) END"""

    west = f"_column * {size}D - {buffer}"
    east = f"(_column + 1) * {size}D + {buffer}"
    rows_sql = _covering_range_sql(
        "least(_enters, _leaves)", "greatest(_enters, _leaves)", buffer, size, block_y
    )
    return (
        edges.selectExpr(
            "*",
            f"{_covering_range_sql('a_lon', 'b_lon', buffer, size, block_x)} AS _column",
        )
        .selectExpr(
            "*",
            f"{interpolate_lat(west)} AS _enters",
            f"{interpolate_lat(east)} AS _leaves",
        )
        .selectExpr("*", f"{rows_sql} AS _row")
        .selectExpr(*edges.columns, _CELL_ID_SQL)
    )


def prefilter_points_near_edges(
    points: DataFrame, edges: DataFrame, radius: float
) -> DataFrame:
    """Keep points in cells near an edge: all within ``radius``, plus some false positives."""
    size = _cell_size(radius)
    cells = KeySet(_explode_edge_cells(edges, radius, size).select("_cell"))
    return cells.rows_in(_with_point_cell(points, radius, size)).drop("_cell")


def _deal_out(salted: DataFrame, tasks: int, together: int) -> DataFrame:
    """Repartition salted cells into ``tasks`` partitions, in blocks ``together`` cells wide.

    Adaptive execution would size partitions by their input, ignoring the join's fan-out.
    Neighbouring cells are co-located, so that the copies of an edge compress to little more than
    one. The salt becomes the partition ID, so a hot cell's buckets go to consecutive partitions.
    """
    column = f"_cell div {geometry.CELL_STRIDE}"
    row = f"pmod(_cell, {geometry.CELL_STRIDE})"
    block_hash = f"hash({column} div {together}, {row} div {together})"
    partition_id = expr(f"int(pmod({block_hash}, {tasks}) + {SALT})")
    return salted.withColumn(SALT, partition_id).repartitionById(tasks, SALT)


def _salted_cells(
    points: DataFrame, edges: DataFrame, radius: float, point_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``PAIR_PARTITION_KEYS`` to both sides, co-locating points with edges in range."""
    point_bytes = input_bytes(points)
    edge_bytes = input_bytes(edges)
    is_small_batch = point_bytes < min(FEW_POINTS_BYTES, edge_bytes / 8)
    if is_small_batch:
        # The size of the pruned edge set scales with the size of the batch.
        edge_bytes = 8 * point_bytes
    tasks = tasks_for(points.sparkSession, point_bytes + edge_bytes, TASK_INPUT_BYTES)
    # For a small batch, single cells prune more edges than whole blocks would.
    block_width = CELLS_PER_SIDE if tasks and not is_small_batch else 1
    size = _cell_size(radius)
    point_cells = _with_point_cell(points, radius, block_width * size)
    edge_cells = _explode_edge_cells(edges, radius, block_width * size)
    if is_small_batch:
        edge_cells = edge_cells.join(
            broadcast(point_cells.select("_cell").distinct()), "_cell", "left_semi"
        )
    point_cells, edge_cells = salt_join_sides(
        point_cells, edge_cells, ["_cell"], point_keys, weigh_other=True, tasks=tasks
    )
    if tasks:
        group_width = CELLS_PER_SIDE // block_width
        point_cells = _deal_out(point_cells, tasks, group_width)
        edge_cells = _deal_out(edge_cells, tasks, group_width)
    if block_width > 1:
        point_cells = _with_point_cell(point_cells, radius, size)
        edge_blocks = edge_cells.withColumnRenamed("_cell", "_square")
        edge_cells = _explode_edge_cells(edge_blocks, radius, size, "_square").drop(
            "_square"
        )
    return point_cells, edge_cells


def join_edges_within(
    points: DataFrame,
    edges: DataFrame,
    radius: float,
    point_keys: Sequence[str],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join each point to every edge at most ``radius`` away.

    Adds ``DISTANCE`` and ``PAIR_PARTITION_KEYS``. With ``keep_unmatched``, each unmatched point
    is kept as one row with nulls.
    """
    point_cells, edge_cells = _salted_cells(points, edges, radius, point_keys)
    # Force a sort-merge join: Spark's size estimate ignores edge replication and could broadcast.
    edge_cells = edge_cells.withColumnsRenamed(
        {"_cell": "_edge_cell", SALT: "_edge_salt"}
    ).hint("merge")
    distance = geometry.distance_to_edge()
    join_condition = expr(f"_cell = _edge_cell AND {SALT} = _edge_salt") & (
        distance <= radius
    )
    return (
        point_cells.join(
            edge_cells, join_condition, "left" if keep_unmatched else "inner"
        )
        .withColumn(DISTANCE, distance)
        .drop("_edge_cell", "_edge_salt", *EDGE_COLUMNS)
    )


def join_centres_within(
    points: DataFrame, centres: DataFrame, radius: float, point_keys: Sequence[str]
) -> DataFrame:
    """Join points to a sparse set of centres within ``radius``, adding a ``centre`` struct."""
    targets = points_as_edges(centres.selectExpr("lon", "lat", "struct(*) AS centre"))
    return join_edges_within(points, targets, radius, point_keys)


def nearest_per_point(
    pairs: DataFrame, point_keys: Sequence[str], line_key: str
) -> DataFrame:
    """Keep each point's nearest pair from ``join_edges_within``; ties go to the lowest key."""
    nearest = first_per_key(
        pairs, [*PAIR_PARTITION_KEYS, *point_keys], f"{DISTANCE}, {line_key}"
    )
    return nearest.drop(*PAIR_PARTITION_KEYS)


def nearest_line(
    points: DataFrame,
    edges: DataFrame,
    radius: float,
    point_keys: Sequence[str],
    line_key: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Match each point to the nearest line at most ``radius`` away; ties go to the lowest key."""
    pairs = join_edges_within(points, edges, radius, point_keys, keep_unmatched)
    return nearest_per_point(pairs, point_keys, line_key)


def nearest_distant_line(
    points: DataFrame,
    edges: DataFrame,
    radius: float,
    point_keys: Sequence[str],
    line_key: str,
) -> DataFrame:
    """Match points like ``nearest_line``, for a radius that covers thousands of edges.

    A sample of one edge per tile gives an upper bound on the distance to a point's nearest line.
    Only the tiles within that bound are then searched in full, and most of those are empty.
    """
    tile_size = radius / 8
    edge_tiles = _explode_edge_cells(edges, 0, tile_size)
    sample_edges = first_per_key(edge_tiles, ["_cell"], ", ".join(EDGE_COLUMNS)).drop(
        "_cell"
    )
    # Every edge within the radius has a sample edge less than one tile diagonal farther away.
    nearest_sample = nearest_line(
        points, sample_edges, radius + 1.5 * tile_size, point_keys, line_key
    )
    upper_bound = f"(least({DISTANCE}, {radius}D) + {_MARGIN}D)"
    search_tiles = (
        materialize(
            nearest_sample.selectExpr(*points.columns, f"{upper_bound} AS _bound")
        )
        .selectExpr(
            "*", f"{_covering_range_sql('lon', 'lon', '_bound', tile_size)} AS _column"
        )
        .selectExpr(
            "*", f"{_covering_range_sql('lat', 'lat', '_bound', tile_size)} AS _row"
        )
        .selectExpr(*points.columns, "_bound", _CELL_ID_SQL)
    )
    search_tiles, edge_tiles = salt_join_sides(
        search_tiles, edge_tiles, ["_cell"], point_keys, weigh_other=True
    )
    pairs = (
        search_tiles.join(edge_tiles.hint("merge"), list(PAIR_PARTITION_KEYS))
        .withColumn(DISTANCE, geometry.distance_to_edge())
        .filter(f"{DISTANCE} <= least(_bound, {radius}D)")
        .drop("_bound", *PAIR_PARTITION_KEYS, *EDGE_COLUMNS)
    )
    return first_per_key(pairs, point_keys, f"{DISTANCE}, {line_key}")


def match_shapes_to_lines(
    shapes: DataFrame, lines: DataFrame, radius: float, shape_key: str, line_key: str
) -> DataFrame:
    """Return the shape and line keys where every shape vertex is within ``radius`` of the line.

    Both sides must have a unique key and valid WKT in ``geom``.
    """
    # Count in a separate select: next to the generator, the WKT would be read once per vertex.
    vertices = (
        shapes.select(
            shape_key, "geom", geometry.vertex_count("geom").alias("_vertices")
        )
        .select(
            "*",
            posexplode(flatten(geometry.pieces("geom"))).alias("_number", "_vertex"),
        )
        .select(shape_key, "_vertices", "_number", "_vertex.*")
    )
    edges = line_edges(lines.select(line_key, "geom"))
    return (
        join_edges_within(vertices, edges, radius, [shape_key, "_number"])
        .select(*PAIR_PARTITION_KEYS, shape_key, "_vertices", "_number", line_key)
        .distinct()
        .groupBy(shape_key, "_vertices", line_key)
        .count()
        .filter("count = _vertices")
        .select(shape_key, line_key)
    )
