"""Running counts over the crash feed.

Rows can arrive weeks late and must still be counted exactly once, so there is no watermark and
state is never evicted. The feed checks keep one small key per update in Spark's state store, which
``start_session`` configures to be disk-backed. The weekly counts persist one row per crash, factor
and date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    current_timestamp,
    date_sub,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    to_date,
)

from kerbline.functions.crashes import cited_factors
from kerbline.functions.geometry import is_missing_position
from kerbline.incremental.keyed import (
    ChangedKeys,
    read_keyed,
    merge_totals,
    write_keyed,
)
from kerbline.models.staging import stage_collisions, cast_collisions
from kerbline.operators.lineage import materialize
from kerbline.sources.raw import empty_dataframe
from kerbline.sources.store import TableStore
from kerbline.streaming.runner import AVAILABLE_NOW, Pace, read_feed, run_stream

DAILY_CHECKS = "daily_feed_checks"
WEEKLY_COUNTS = "weekly_factor_counts"
CITATIONS = "factor_citations"
# A report published more than this many days after its crash is late.
LATE_AFTER_DAYS = 7
# Days per partition of the count tables. A batch rewrites only the affected partitions.
DAYS_PER_BLOCK = 64

_DAY_KEYS = ("published_day",)
_WINDOW_KEYS = ("window_start", "contributing_factor")
_LAST_BATCH_ID_COLUMN = "last_batch_id"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a burst
    of redelivered rows does not skew one task. All rows in a batch get the same timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def flag_update_errors(updates: DataFrame) -> DataFrame:
    """Return each update's publication day and a boolean flag for each daily metric."""
    delay_days = datediff("published_day", "crash_date")
    quality_checks = {
        "no_position_count": is_missing_position("lon", "lat"),
        "bad_date_count": isnull("crash_date"),
        "future_date_count": delay_days < 0,
        "late_count": delay_days > LATE_AFTER_DAYS,
        "bad_casualty_count": expr(
            "nvl(persons_injured < 0 OR persons_killed < 0, true)"
        ),
    }
    return (
        cast_collisions(updates, "update_id", "published_at", "is_deleted")
        .withColumn("published_day", to_date("published_at"))
        .select(
            "update_id",
            "published_day",
            lit(True).alias("update_count"),
            col("is_deleted").alias("delete_count"),
            *[
                (~col("is_deleted") & condition).alias(name)
                for name, condition in quality_checks.items()
            ],
        )
    )


def daily_counts(flagged_updates: DataFrame) -> DataFrame:
    """Count the true values of each flag per publication day. Expects deduplicated updates."""
    flag_columns = flagged_updates.drop("update_id", *_DAY_KEYS).columns
    return flagged_updates.groupBy(*_DAY_KEYS).agg(
        *[count_if(name).alias(name) for name in flag_columns]
    )


def citations(updates: DataFrame) -> DataFrame:
    """Return each report's cited factors and crash date. Later amendments do not retract them."""
    return (
        stage_collisions(updates.filter("NOT is_deleted"))
        .filter("crash_date IS NOT NULL")
        .withColumn("contributing_factor", explode(cited_factors()))
        .select("collision_id", "contributing_factor", "crash_date")
    )


def added_window_counts(
    existing_df: DataFrame, new_df: DataFrame, days: int = 7
) -> DataFrame:
    """Compute the ``crash_count`` delta from new citations per sliding window of ``days`` days.

    A crash with a corrected date can appear in the same window twice but is counted only once.
    """
    return (
        existing_df.withColumn("is_new", lit(False))
        .unionByName(new_df.withColumn("is_new", lit(True)))
        .withColumn("days_back", explode(lit(list(range(days)))))
        .withColumn("window_start", date_sub("crash_date", "days_back"))
        .groupBy(*_WINDOW_KEYS, "collision_id")
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .groupBy(*_WINDOW_KEYS)
        .agg(count("*").alias("crash_count"))
    )


def _init_counts_table(
    store: TableStore, table: str, counts: DataFrame, date_column: str
) -> None:
    if not store.has(table):
        write_keyed(store, f"unix_date({date_column})", {table: counts}, DAYS_PER_BLOCK)


def _changed_day_keys(
    store: TableStore, counts: DataFrame, keys: tuple[str, ...]
) -> ChangedKeys:
    return ChangedKeys(store, counts, f"unix_date({keys[0]})", keys, DAYS_PER_BLOCK)


def stream_feed_checks(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the feed into daily counts of updates, deletions and invalid or late reports.

    A spike in any count indicates an upstream change. Each stored row records the ID of the last
    batch that updated it, which makes batch replays idempotent.
    """
    flagged_updates = flag_update_errors(read_feed(spark, data_dir, pace))
    store = TableStore(spark, target_dir)

    def with_batch_id(counts: DataFrame, batch_id: int) -> DataFrame:
        return counts.withColumn(_LAST_BATCH_ID_COLUMN, lit(batch_id).cast("long"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.finish_pending()
        delta = materialize(daily_counts(batch_df))
        changed_keys = _changed_day_keys(store, delta, _DAY_KEYS)
        existing_df = changed_keys.rows_in(DAILY_CHECKS)
        if (
            changed_keys
            and existing_df.filter(col(_LAST_BATCH_ID_COLUMN) == batch_id).isEmpty()
        ):
            totals = merge_totals(
                existing_df.drop(_LAST_BATCH_ID_COLUMN), delta, _DAY_KEYS
            )
            store.replace(
                changed_keys.replaced_in(DAILY_CHECKS, with_batch_id(totals, batch_id))
            )

    empty_counts = with_batch_id(
        daily_counts(empty_dataframe(spark, flagged_updates.schema)), -1
    )
    _init_counts_table(store, DAILY_CHECKS, empty_counts, "published_day")
    run_stream(
        deduplicate_stream(flagged_updates), DAILY_CHECKS, store, merge_batch, pace
    )
    return read_keyed(store, DAILY_CHECKS).drop(_LAST_BATCH_ID_COLUMN)


def stream_weekly_factor_counts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the feed into crash counts per factor over seven-day sliding windows.

    Citations and their counts are committed together, which makes batch replays idempotent.
    """
    citation_stream = citations(read_feed(spark, data_dir, pace))
    store = TableStore(spark, target_dir)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        store.finish_pending()
        new_df = materialize(batch_df.distinct())
        changed_crashes = ChangedKeys(
            store, new_df.select("collision_id").distinct(), "collision_id"
        )
        existing_df = changed_crashes.rows_in(CITATIONS)
        delta = materialize(added_window_counts(existing_df, new_df))
        changed_windows = _changed_day_keys(store, delta, _WINDOW_KEYS)
        totals = merge_totals(
            changed_windows.rows_in(WEEKLY_COUNTS), delta, _WINDOW_KEYS
        )
        store.replace(
            changed_crashes.replaced_in(
                CITATIONS, existing_df.unionByName(new_df).distinct()
            ),
            changed_windows.replaced_in(WEEKLY_COUNTS, totals),
        )

    empty_citations = empty_dataframe(spark, citation_stream.schema)
    if not store.has(CITATIONS):
        write_keyed(store, "collision_id", {CITATIONS: empty_citations})
    empty_counts = added_window_counts(empty_citations, empty_citations)
    _init_counts_table(store, WEEKLY_COUNTS, empty_counts, "window_start")
    run_stream(citation_stream, WEEKLY_COUNTS, store, merge_batch, pace)
    return read_keyed(store, WEEKLY_COUNTS)
