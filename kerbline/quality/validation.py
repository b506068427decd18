"""Run data quality checks against a single layer, the stored warehouse or the raw sources."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerbline.models.codes import decode
from kerbline.operators.lineage import materialize
from kerbline.plans.build import get_or_build_store
from kerbline.plans.warehouse import MODELS, Warehouse
from kerbline.quality import checks
from kerbline.quality.rules import MODEL_CHECKS, SOURCE_CHECKS
from kerbline.sources.store import TableStore

_CHECKED_MODELS = tuple(dict.fromkeys(check.table for check in MODEL_CHECKS))
# Key columns used to identify failing rows across all models.
_TRACE_COLUMN_TYPES = {
    "collision_id": "long",
    "segment_id": "long",
    "contributing_factor": "string",
}


class CheckOutcome(NamedTuple):
    """Validation results (one row per check) and an overall pass/fail flag."""

    results: DataFrame
    passed: bool


def run_model_checks(
    rules: Sequence[checks.Check], read_table: checks.TableReader
) -> DataFrame:
    """Run the given checks and return one result row per check.

    ``failures`` counts values for ``unique`` and ``accepted_values``, and rows otherwise.
    """
    is_value_check = col("check_name").isin(checks.UNIQUE, checks.ACCEPTED_VALUES)
    failures = when(is_value_check, col("failing_values")).otherwise(
        col("failing_rows")
    )
    return checks.summarize_checks(
        rules, checks.find_failing_values(rules, read_table)
    ).select(
        col("table_name").alias("model"),
        "column_name",
        "check_name",
        failures.alias("failures"),
        "passed",
    )


def check_warehouse(spark: SparkSession, folder: str) -> CheckOutcome:
    """Run all checks on the models in ``folder``. Failed checks do not raise or modify data."""
    layer = decode("model", {name: model.layer for name, model in MODELS.items()})
    results = run_model_checks(MODEL_CHECKS, TableStore(spark, folder).read)
    results = materialize(results.select(layer.alias("layer"), "*"))
    return CheckOutcome(results, results.filter("NOT passed").isEmpty())


def check_all_models(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the result of every declared model check, labeled by layer.

    The warehouse in ``target_dir`` is validated as stored, and is built first only if it does not
    exist.
    """
    store = get_or_build_store(spark, data_dir, target_dir, _CHECKED_MODELS)
    return check_warehouse(spark, store.folder).results


def _store_failures(
    store: TableStore, rules: Sequence[checks.Check], read_table: checks.TableReader
) -> DataFrame:
    """Overwrite ``failing_<table>`` for each checked table and return the failing values."""
    failing_values = materialize(checks.find_failing_values(rules, read_table))
    failures_by_table = checks.failing_rows(rules, read_table, failing_values)
    store.write_all({f"failing_{table}": df for table, df in failures_by_table.items()})
    return failing_values


def failing_model_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the crash, segment and factor keys of the rows that fail each model check.

    The full rows are written to ``failing_<model>`` alongside the warehouse in ``target_dir``,
    which is built first only if it does not exist.
    """
    store = get_or_build_store(spark, data_dir, target_dir, _CHECKED_MODELS)
    _store_failures(store, MODEL_CHECKS, store.read)

    def read_failing_keys(model: str) -> DataFrame:
        df = store.read(f"failing_{model}")
        return df.selectExpr(
            f"'{MODELS[model].layer}' AS layer",
            f"'{model}' AS model",
            "column_name",
            "check_name",
            *(
                (
                    c
                    if c in df.columns
                    else f"cast(NULL AS {_TRACE_COLUMN_TYPES[c]}) AS {c}"
                )
                for c in _TRACE_COLUMN_TYPES
            ),
        )

    return reduce(DataFrame.union, map(read_failing_keys, _CHECKED_MODELS))


def _check_layer(warehouse: Warehouse, layer: str) -> DataFrame:
    rules = [check for check in MODEL_CHECKS if MODELS[check.table].layer == layer]
    return run_model_checks(rules, warehouse.table)


def check_staging_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged crashes and segments before downstream layers use them."""
    return _check_layer(Warehouse(spark, data_dir), "staging")


def check_intermediate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys of the street matches and the unpivoted factors."""
    warehouse = Warehouse(spark, data_dir)
    warehouse.compute_once("stg_street_segments")
    return _check_layer(warehouse, "intermediate")


def check_mart_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the two dimension tables and the two fact tables."""
    warehouse = Warehouse(spark, data_dir)
    warehouse.compute_once("stg_collisions", "stg_street_segments")
    return _check_layer(warehouse, "marts")


def check_report_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both reports before they are published."""
    warehouse = Warehouse(spark, data_dir)
    warehouse.compute_once("stg_street_segments")
    warehouse.match_once("rpt_dangerous_corridors", "rpt_factor_contributions")
    return _check_layer(warehouse, "reports")


def check_raw_sources(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Validate the raw sources to catch data quality issues that staging would mask.

    Each source's failing rows are written to ``failing_<source>`` with the check they failed.
    """
    read_table = Warehouse(spark, data_dir).table
    failing_values = _store_failures(
        TableStore(spark, target_dir), SOURCE_CHECKS, read_table
    )
    summary = checks.summarize_checks(SOURCE_CHECKS, failing_values)
    return summary.withColumnRenamed("table_name", "source_table")
