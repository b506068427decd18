"""Build the whole warehouse, or a single model, as persisted tables.

If ``target_dir`` is omitted, tables are written to a scratch directory scoped to the application.
"""

import uuid
from collections.abc import Collection, Iterable
from concurrent.futures import Future
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbline.concurrency import side_by_side
from kerbline.plans.warehouse import (
    MODELS,
    PUBLISHED_MODELS,
    Warehouse,
    is_built,
    with_ancestors,
)
from kerbline.sources.raw import read_source
from kerbline.sources.store import TableStore


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    select: Iterable[str] = MODELS,
    run_id: str | None = None,
) -> DataFrame:
    """Build the selected models and their ancestors from the raw sources, and return row counts.

    Every model reads its inputs from persisted tables, so street matching runs once. A table
    replaces its previous version only when complete, so an interrupted build is safe to rerun.
    Pass the interrupted build's ``run_id`` to resume it and reuse its completed tables.
    """
    store, run_id = TableStore(spark, target_dir), run_id or uuid.uuid4().hex
    store.finish_pending()
    futures: dict[str, Future[DataFrame]] = {}

    def get_table(name: str) -> DataFrame:
        if name in MODELS:
            return futures[name].result()
        return read_source(spark, data_dir, name)

    def build(name: str) -> DataFrame:
        if store.has(name, run_id):
            return store.read(name)
        model = MODELS[name]
        return store.write(
            name, model.derive(*map(get_table, model.inputs)), run_id=run_id
        )

    with side_by_side(spark) as submit:
        for name in with_ancestors(select):
            futures[name] = submit(build, name)

    row_counts = [
        get_table(name).selectExpr(
            f"'{name}' AS model",
            f"'{MODELS[name].layer}' AS layer",
            "count(*) AS row_count",
        )
        for name in futures
        if name in PUBLISHED_MODELS
    ]
    return reduce(DataFrame.unionByName, row_counts)


def get_or_build_store(
    spark: SparkSession, data_dir: str, target_dir: str | None, models: Collection[str]
) -> TableStore:
    """Return the table store in ``target_dir``, building the models first if any is missing."""
    store = TableStore(spark, target_dir)
    store.finish_pending()
    if not all(is_built(store, name) for name in models):
        build_all_models(spark, data_dir, store.folder, select=models)
    return store


def _build_model(
    spark: SparkSession, data_dir: str, name: str, target_dir: str | None
) -> DataFrame:
    """Compute one model without persisting its ancestors, overwrite its table and read it back."""
    store = TableStore(spark, target_dir)
    warehouse = Warehouse(spark, data_dir)
    store.finish_pending()
    if MODELS[name].layer == "reports":
        warehouse.compute_once("stg_street_segments")
    return MODELS[name].in_order(store.write(name, warehouse.derive(name)))


def stg_collisions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the staging table of typed crash reports that have both coordinates.

    Crashes without coordinates cannot be matched to a street. Implausible coordinates are kept
    here and rejected during street matching.
    """
    return _build_model(spark, data_dir, "stg_collisions", target_dir)


def stg_street_segments(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the centerline staging table, with codes mapped to labels and one row per segment ID.

    Duplicate IDs are resolved by keeping the first row in source order, regardless of road class.
    """
    return _build_model(spark, data_dir, "stg_street_segments", target_dir)


def stg_pavement(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stage every pavement inspection with a parsed timestamp, validated geometry and a tier."""
    return _build_model(spark, data_dir, "stg_pavement", target_dir)


def int_collisions_geocoded(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the mapping from each crash to the nearest driveable segment within the match radius.

    Crashes in car parks, on private roads or with bad coordinates are unmatched and dropped.
    """
    return _build_model(spark, data_dir, "int_collisions_geocoded", target_dir)


def int_crash_factors_unpivoted(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the unpivoted contributing factors, with one row per vehicle with a cited factor."""
    return _build_model(spark, data_dir, "int_crash_factors_unpivoted", target_dir)


def dim_street_segments(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the dimension of driveable segments, with the attributes that reports group by."""
    return _build_model(spark, data_dir, "dim_street_segments", target_dir)


def dim_intersections(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the intersection dimension from endpoints shared by differently named streets."""
    return _build_model(spark, data_dir, "dim_intersections", target_dir)


def fct_crashes_enriched(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the fact table with the time, location and severity of each matched crash.

    Borough is left to the segment, because the value on crash reports is often missing or wrong.
    """
    return _build_model(spark, data_dir, "fct_crashes_enriched", target_dir)


def fct_crash_factors(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the fact table with one row per crash and factor, to count crashes and not vehicles."""
    return _build_model(spark, data_dir, "fct_crash_factors", target_dir)


def rpt_dangerous_corridors(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the report of the most dangerous segments and their top factors, worst first."""
    return _build_model(spark, data_dir, "rpt_dangerous_corridors", target_dir)


def rpt_factor_contributions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the report of crashes per segment by bike lane, speed limit, road class and factor.

    A ``rate_ratio`` above 1 means more crashes per segment than the network rate over all factors.
    """
    return _build_model(spark, data_dir, "rpt_factor_contributions", target_dir)
