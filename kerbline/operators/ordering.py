"""Global running totals, ranks and lags without a single-partition sort.

Rows are range-partitioned by the sort order and each partition is processed independently. A
one-row summary per partition supplies the values carried over from the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    get,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from kerbline.operators.lineage import materialize
from kerbline.operators.skew import salted_join

_PARTITION_ID = "_slice"


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range bounds are sampled, so materialize to keep the partition IDs stable across reads.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(_PARTITION_ID, spark_partition_id())
    )


def _collect_partition_summaries(
    partitioned: DataFrame, *aggregates: Column
) -> list[Row]:
    """One row per slice, in order; there are at most ``spark.sql.shuffle.partitions``."""
    return sorted(
        partitioned.groupBy(_PARTITION_ID).agg(*aggregates).collect(),
        key=lambda row: row[_PARTITION_ID],
    )


def _one_task_per_partition(
    partitioned: DataFrame, summaries: Sequence[Row]
) -> DataFrame:
    """Repartition directly by ID; hashing would give some tasks several ranges and others none."""
    return partitioned.repartitionById(
        summaries[-1][_PARTITION_ID] + 1 if summaries else 1, _PARTITION_ID
    )


def _previous_partition_value(summaries: Sequence[Row], values: Sequence) -> Column:
    """Return the previous partition's value for each row, or null in the first partition."""
    carried_over = {
        row[_PARTITION_ID]: value
        for row, value in zip(summaries[1:], values, strict=False)
    }
    by_partition = [
        carried_over.get(i) for i in range(max(carried_over, default=0) + 1)
    ]
    return get(lit(by_partition), _PARTITION_ID)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum for each of ``totals``. ``order_by`` must have no ties."""
    partitioned = _range_partition(df, order_by)
    summaries = _collect_partition_summaries(
        partitioned, *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    window = (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        cumulative_totals = list(accumulate(row[name] or 0 for row in summaries))
        offset = zeroifnull(_previous_partition_value(summaries, cumulative_totals))
        return offset + F.sum(zeroifnull(totals[name])).over(window)

    total_columns = {name: build_running_total(name) for name in totals}
    return (
        _one_task_per_partition(partitioned, summaries)
        .withColumns(total_columns)
        .drop(_PARTITION_ID)
    )


def rank_by(df: DataFrame, key: str, score_col: str, rank_col: str) -> DataFrame:
    """Add each key's rank: 1 plus the number of keys with a higher score, so ties share a rank.

    All rows of a key must have the same non-null score. Only distinct scores are sorted.
    """
    df = materialize(df)
    scores = df.groupBy(score_col).agg(count_distinct(key).alias("_tied"))
    cumulative = with_running_totals(
        scores, [desc(score_col)], {"_at_least": col("_tied")}
    )
    ranks = cumulative.selectExpr(score_col, f"_at_least - _tied + 1 AS {rank_col}")
    return salted_join(df, ranks, [score_col], [key]).select(*df.columns, rank_col)


def top_n_per_group(
    df: DataFrame, group_col: str, score_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group by score, including ties, ranked in ``rank_col``."""
    rank = F.rank().over(Window.partitionBy(group_col).orderBy(desc(score_col)))
    # Filter on the uncast rank, so that each task can keep only its local top n before the shuffle.
    ranked = df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
    return ranked.withColumn(rank_col, col(rank_col).cast("long"))


def with_previous(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a lagged ``previous_<column>`` for each column of ``order_by`` (ascending, no ties).

    To lag within groups, put the group key first in the sort order and compare it with its
    previous value. Unlike a window per group, this spreads a very large group over many tasks.
    """
    partitioned = _range_partition(df, order_by)
    summaries = _collect_partition_summaries(
        partitioned, F.max(struct(*order_by)).alias("last")
    )
    window = Window.partitionBy(_PARTITION_ID).orderBy(*order_by)
    is_first_row = row_number().over(window) == 1

    def build_lag(name: str) -> Column:
        carried_over = _previous_partition_value(
            summaries, [row["last"][name] for row in summaries]
        )
        return when(is_first_row, carried_over).otherwise(lag(name).over(window))

    lag_columns = {f"previous_{name}": build_lag(name) for name in order_by}
    return (
        _one_task_per_partition(partitioned, summaries)
        .withColumns(lag_columns)
        .drop(_PARTITION_ID)
    )
