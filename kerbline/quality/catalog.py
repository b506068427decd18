"""The data catalog: descriptions, lineage and completeness of each model and column."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    count,
    expr,
    inline,
    lit,
    zeroifnull,
)

from kerbline.functions.crashes import FACTOR_COLUMNS
from kerbline.operators.key_sets import bit_mask, is_integer_column, word_index
from kerbline.plans.build import get_or_build_store
from kerbline.plans.warehouse import MODELS, PUBLISHED_MODELS, Warehouse
from kerbline.quality.rules import MODEL_CHECKS


class CatalogEntry(NamedTuple):
    """A model's description, grain (the columns that should identify a row) and logical parents.

    The ``parents`` are published models or raw sources. The build may compute the same rows more
    directly from a working table.
    """

    description: str
    grain: tuple[str, ...]
    parents: tuple[str, ...]


_CRASH_FACTOR_GRAIN = ("collision_id", "contributing_factor")
_REPORT_PARENTS = ("dim_street_segments", "fct_crash_factors", "fct_crashes_enriched")

CATALOG_ENTRIES = {
    "stg_collisions": CatalogEntry(
        "Typed crash reports that have both coordinates.",
        ("collision_id",),
        ("collisions",),
    ),
    "stg_street_segments": CatalogEntry(
        "The centerline with its codes decoded.", ("segment_id",), ("street_segments",)
    ),
    "stg_pavement": CatalogEntry(
        "Pavement inspections with a rating tier.", (), ("pavement_ratings",)
    ),
    "int_collisions_geocoded": CatalogEntry(
        "The nearest driveable segment of each crash that has one in reach.",
        ("collision_id",),
        ("stg_collisions", "stg_street_segments"),
    ),
    "int_crash_factors_unpivoted": CatalogEntry(
        "The factors of each crash, repeated where several vehicles cite the same one.",
        _CRASH_FACTOR_GRAIN,
        ("stg_collisions",),
    ),
    "dim_street_segments": CatalogEntry(
        "The roads that motor vehicles use.", ("segment_id",), ("stg_street_segments",)
    ),
    "dim_intersections": CatalogEntry(
        "Points where differently named streets end.",
        ("lat", "lon"),
        ("dim_street_segments",),
    ),
    "fct_crashes_enriched": CatalogEntry(
        "When, where and how harmful each matched crash was.",
        ("collision_id",),
        ("int_collisions_geocoded", "stg_collisions"),
    ),
    "fct_crash_factors": CatalogEntry(
        "The distinct factors of each crash.",
        _CRASH_FACTOR_GRAIN,
        ("int_crash_factors_unpivoted",),
    ),
    "rpt_dangerous_corridors": CatalogEntry(
        "Segments by the severity of their crashes, with their most cited factors.",
        ("contributing_factor", "segment_id"),
        _REPORT_PARENTS,
    ),
    "rpt_factor_contributions": CatalogEntry(
        "Crashes per segment by road attribute and factor, against the network's rate.",
        ("attribute_name", "attribute_value", "contributing_factor"),
        _REPORT_PARENTS,
    ),
}

# A description applies to the column in every model, unless a model.column entry overrides it.
COLUMN_DESCRIPTIONS = {
    "collision_id": "Number of the crash report.",
    "crash_date": "Day of the crash; null if the report's text is no date.",
    "crash_time": "Local time of the crash as it was written.",
    "lon": "Degrees east, WGS84.",
    "lat": "Degrees north, WGS84.",
    **dict.fromkeys(FACTOR_COLUMNS, "Cause cited for the vehicle of that number."),
    "persons_injured": "People hurt but not killed.",
    "persons_killed": "People who died.",
    "contributing_factor": "A cited cause, spelled exactly as on the report.",
    "segment_id": "Number of a physical stretch of road in the centerline.",
    "geom": "The line as WKT; null if the source's text is no valid line.",
    "roadway_type": "Class of road, such as street, highway or ramp.",
    "number_of_travel_lanes": "Lanes for moving traffic.",
    "speed_limit": "Signed limit in miles per hour.",
    "one_way": "Whether traffic runs one way; null if unknown or closed to vehicles.",
    "full_street_name": "Name of the street in the centerline.",
    "bike_lane": "Kind of bike lane; null for none.",
    "borough": "Borough according to the centerline.",
    "stg_collisions.borough": "Borough as typed on the report; often missing or wrong.",
    "stg_pavement.borough": "Borough as typed by the inspector.",
    "vertex_count": "Vertices of the inspected line.",
    "oft_code": "Code for the inspected stretch: its street and the two that bound it.",
    "system_rating": "Pavement score from 1, the worst, to 10; null if not rated.",
    "rating_tier": "The score in five bands, from very_poor to excellent.",
    "non_rating_reason": "Why the inspector gave no score.",
    "on_street_name": "Street as typed by the inspector.",
    "road_type": "Kind of road as typed by the inspector.",
    "inspection_time": "Local time of the inspection.",
    "intersection_id": "Digest of the coordinates, the same in every build.",
    "street_names": "Sorted names that meet here, then a null if an unnamed segment does.",
    "rpt_dangerous_corridors.crash_count": "The segment's harmful crashes that cite a factor.",
    "total_severity_score": "Five per death plus one per injury, added once per cited factor.",
    "factor_rank": "Place of the factor on its segment; ties share a place.",
    "factor_crash_count": "The segment's crashes that cite the factor, harmful or not.",
    "attribute_name": "The road attribute that the row compares.",
    "attribute_value": "Its value as text.",
    "crash_count": "Crashes that cite the factor on segments with the value.",
    "segment_count": "Driveable segments with the value, with or without crashes.",
    "crash_rate": "Those crashes per segment.",
    "baseline_rate": "Matched crashes that cite any factor, per driveable segment.",
    "rate_ratio": "The crash rate as a multiple of the baseline.",
}


def describe_model(name: str, df: DataFrame) -> DataFrame:
    """Return one catalog row per column of a model, computed in a single pass."""
    entry = CATALOG_ENTRIES[name]

    def describe_column(column: str, data_type: str) -> Column:
        checks = [c.kind for c in MODEL_CHECKS if (c.table, c.column) == (name, column)]
        description = (
            COLUMN_DESCRIPTIONS.get(f"{name}.{column}") or COLUMN_DESCRIPTIONS[column]
        )
        return expr(f"""struct(
                {MODELS[name].layer!r} AS layer, {name!r} AS model,
                {entry.description!r} AS description, {", ".join(entry.grain)!r} AS grain,
                {", ".join(entry.parents)!r} AS built_from,
                {column!r} AS column_name, {data_type!r} AS data_type, {description!r} AS meaning,
                {", ".join(checks)!r} AS checks,
                count(*) AS row_count, count_if({column} IS NULL) AS null_count)""")

    column_entries = array(*[describe_column(*field) for field in df.dtypes])
    return df.agg(column_entries.alias("entries")).select(inline("entries"))


def describe_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog every model column with its description, lineage, checks and null count."""
    warehouse = Warehouse(spark, data_dir)
    warehouse.compute_once("stg_street_segments")
    warehouse.match_once(*PUBLISHED_MODELS)
    return reduce(
        DataFrame.union,
        [describe_model(n, warehouse.table(n)) for n in PUBLISHED_MODELS],
    )


def upstream_of(name: str) -> set[str]:
    """Return all models and raw sources that a model depends on, directly or transitively."""
    parents = CATALOG_ENTRIES[name].parents if name in CATALOG_ENTRIES else ()
    return set(parents).union(*map(upstream_of, parents))


def grain_counts(df: DataFrame, grain: tuple[str, ...]) -> DataFrame:
    """Return partial counts of ``rows`` and distinct grain ``values`` that sum to the table totals.

    The grain's cardinality is close to the row count, so grouping by it would hold and shuffle
    nearly every row. An integer id is instead counted in bitmaps, 64 consecutive ids per group.
    """
    key = next((name for name in grain if is_integer_column(df, name)), None)
    group_keys = [word_index(name) if name == key else name for name in grain]
    # A null id sets no bit but still counts as one distinct value.
    distinct_count = (
        coalesce(bit_count(bit_or(bit_mask(key))), lit(1)) if key else lit(1)
    )
    return df.groupBy(*group_keys).agg(
        count("*").alias("rows"), distinct_count.alias("values")
    )


def describe_model_lineage(name: str, df: DataFrame) -> DataFrame:
    """Return one row with a model's lineage, ``row_count`` and duplicate count at its grain."""
    entry = CATALOG_ENTRIES[name]
    metadata = {
        "parents": entry.parents,
        "upstream": upstream_of(name),
        "grain": entry.grain,
    }
    duplicate_count = (
        zeroifnull(F.sum("rows") - F.sum("values")) if entry.grain else lit(None)
    )
    return grain_counts(df, entry.grain).select(
        lit(name).alias("model"),
        lit(entry.description).alias("description"),
        *(
            lit(sorted(metadata[field])).cast("array<string>").alias(field)
            for field in metadata
        ),
        zeroifnull(F.sum("rows")).alias("row_count"),
        duplicate_count.cast("long").alias("surplus_rows"),
    )


def model_lineage(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Describe each stored model, trace it to the raw sources and check uniqueness at its grain.

    The warehouse in ``target_dir`` is built first only if it is missing.
    """
    store = get_or_build_store(spark, data_dir, target_dir, PUBLISHED_MODELS)
    return reduce(
        DataFrame.union,
        [describe_model_lineage(name, store.read(name)) for name in PUBLISHED_MODELS],
    )
