"""As-of joins at daily granularity and event counts over date ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, isnull, last, posexplode, struct

from kerbline.operators.skew import salted_join


def join_as_of_day(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    day_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join each row to the latest history row for its key on or before its day.

    ``history`` must have at most one row per key and day; unmatched rows get nulls. Each distinct
    lookup day is unioned with the history once, so a key's timeline has at most two entries per
    calendar day, and no row is joined to all earlier states.
    """
    state = struct(*[name for name in history.columns if name not in (*keys, day_col)])
    states = history.select(*keys, day_col, state.alias("_state"))
    lookups = df.select(*keys, day_col).distinct()
    timeline = states.unionByName(lookups, allowMissingColumns=True).dropna(
        subset=[*keys, day_col]
    )
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(day_col, isnull("_state"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_states = (
        timeline.withColumn(
            "_latest", last("_state", ignorenulls=True).over(as_of_window)
        )
        .filter("_state IS NULL")
        .select(*keys, day_col, "_latest.*")
    )
    return salted_join(df, as_of_states, [*keys, day_col], salt_cols, "left")


def count_in_periods(
    df: DataFrame,
    id_cols: Sequence[str],
    daily_counts: DataFrame,
    keys: Sequence[str],
    periods: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Add the event count for each row's key in each named, inclusive range of day numbers.

    ``daily_counts`` has a ``count`` per key and ``day``; ``id_cols`` must be a unique key of
    ``df``. Each count is the difference of two running totals, so its cost is independent of the
    period length and the number of events.
    """
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("day"))
    totals = daily_counts.dropna().select(*keys, "day", running_total.alias("_to_date"))
    bounds = [day for start, end in periods.values() for day in (start - 1, end)]
    lookups = df.select("*", posexplode(array(*bounds)).alias("_bound", "day"))

    def total_at(bound_index: int) -> Column:
        return expr(f"nvl(sum(_to_date) FILTER (WHERE _bound = {bound_index}), 0)")

    counts = [
        (total_at(2 * n + 1) - total_at(2 * n)).alias(name)
        for n, name in enumerate(periods)
    ]
    return (
        join_as_of_day(lookups, totals, keys, "day", id_cols)
        .groupBy(*df.columns)
        .agg(*counts)
    )
