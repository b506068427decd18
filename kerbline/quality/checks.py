"""Four kinds of column check, all evaluated by the same aggregation.

Each table is scanned once to extract its keys and any null or unaccepted values. Each key is
emitted once, in its own type, regardless of how many checks use it. Counting each value per table
then evaluates every check without a join, and partial aggregation combines heavily skewed values
before the shuffle.

Integer keys are first compared as bitmaps, 64 consecutive keys per word, so valid keys need not be
held and shuffled individually. Tables are rescanned only if their bitmaps show a violation, to
count the individual keys in the failing words.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id, zeroifnull

from kerbline.operators.key_sets import KeySet, bit_mask, is_integer_column, word_index
from kerbline.operators.lineage import materialize
from kerbline.operators.skew import salted_join

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. Only ``not_null`` fails on nulls.

    ``accepted`` lists the values allowed by ``accepted_values``. ``parent`` is the table that a
    relationship references, on the column of the same name. ``expression`` is the SQL for a derived
    column that is not stored in the table.
    """

    table: str
    column: str
    kind: str
    accepted: tuple = ()
    parent: str | None = None
    expression: str | None = None


def declare_checks(
    table: str,
    *,
    unique: Sequence[str] = (),
    not_null: Sequence[str] = (),
    accepted_values: dict | None = None,
    relationships: dict[str, str] | None = None,
) -> list[Check]:
    """Build a table's checks. The two dicts map a column to its accepted values or parent table."""
    accepted = (accepted_values or {}).items()
    parents = (relationships or {}).items()
    return [
        *(Check(table, column, UNIQUE) for column in unique),
        *(Check(table, column, NOT_NULL) for column in not_null),
        *(
            Check(table, column, ACCEPTED_VALUES, tuple(values))
            for column, values in accepted
        ),
        *(
            Check(table, column, RELATIONSHIPS, parent=parent)
            for column, parent in parents
        ),
    ]


def _is_cross_row_check(check: Check) -> bool:
    return check.kind in (UNIQUE, RELATIONSHIPS)


def _checked_value_sql(check: Check) -> str:
    """Return SQL that yields a row's value if it is relevant to the check, and null otherwise."""
    value = f"({check.expression or check.column})"
    if check.kind == NOT_NULL:
        return f"if({value} IS NULL, '', NULL)"
    if check.kind == ACCEPTED_VALUES:
        return f"if({value} IN ({', '.join(map(repr, check.accepted))}), NULL, {value})"
    return value


class _CheckGroup:
    """Checks that share the same value counts, keyed by check index, and the tables they read."""

    def __init__(self, checks: dict[int, Check], read_table: TableReader):
        self.checks = checks
        first_check = next(iter(checks.values()))
        table_names = (
            name for check in checks.values() for name in (check.table, check.parent)
        )
        self.tables = list(dict.fromkeys(filter(None, table_names)))
        self._value = _checked_value_sql(first_check)
        self._is_integer = _is_cross_row_check(first_check) and all(
            is_integer_column(read_table(table), first_check.column)
            for table in self.tables
        )

    def evidence(self, table: str) -> str:
        """Return SQL for the table's index in the group and the value as a bigint or a string."""
        key_sql, text_sql = (
            (self._value, "NULL") if self._is_integer else ("NULL", self._value)
        )
        return f"{self.tables.index(table)}, bigint({key_sql}), string({text_sql})"

    def failures(self) -> str:
        """Return SQL mapping check index to failing row count, given a value's ``rows_<place>``."""

        def failure_count_sql(check: Check) -> str:
            row_count = f"rows_{self.tables.index(check.table)}"
            if check.kind == RELATIONSHIPS:
                return f"if(rows_{self.tables.index(check.parent)} = 0, {row_count}, 0)"
            return (
                f"if({row_count} > 1, {row_count}, 0)"
                if check.kind == UNIQUE
                else row_count
            )

        return self._by_number(failure_count_sql)

    def faults(self) -> str:
        """Like ``failures``, but only detect whether any key in a ``bits_<place>`` bitmap fails."""

        def bitmap_violation_sql(check: Check) -> str:
            index = self.tables.index(check.table)
            if check.kind == RELATIONSHIPS:
                return (
                    f"bit_count(bits_{index} & ~bits_{self.tables.index(check.parent)})"
                )
            return f"rows_{index} - bit_count(bits_{index})"

        return (
            self._by_number(bitmap_violation_sql)
            if self._is_integer
            else self.failures()
        )

    def _by_number(self, build_sql: Callable[[Check], str]) -> str:
        return f"map({', '.join(f'{i}, {build_sql(check)}' for i, check in self.checks.items())})"


def _extract_checked_values(
    groups: dict[int, _CheckGroup], read_table: TableReader
) -> DataFrame:
    """Extract the values to check from all tables, as a ``key`` and its ``word`` or as ``text``."""

    def unpivot_table(table: str) -> DataFrame:
        exprs = [
            f"{i}, {g.evidence(table)}" for i, g in groups.items() if table in g.tables
        ]
        stack_sql = (
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (tally, place, key, text)"
        )
        return (
            read_table(table)
            .selectExpr(stack_sql)
            .filter("key IS NOT NULL OR text IS NOT NULL")
        )

    tables = dict.fromkeys(table for group in groups.values() for table in group.tables)
    return reduce(DataFrame.union, map(unpivot_table, tables)).withColumn(
        "word", word_index("key")
    )


def _find_violations(
    values: DataFrame,
    groups: dict[int, _CheckGroup],
    key_column: str,
    build_sql: Callable[[_CheckGroup], str],
) -> DataFrame:
    """Return one row per failed check for each text or ``key_column`` (key or word) value."""
    table_indexes = range(max(len(group.tables) for group in groups.values()))
    when_clauses = " ".join(
        f"WHEN {i} THEN {build_sql(group)}" for i, group in groups.items()
    )
    return (
        values.withColumn("bit", bit_mask("key"))
        .groupBy("tally", key_column, "text")
        .agg(
            *(expr(f"count_if(place = {i}) AS rows_{i}") for i in table_indexes),
            *(
                expr(f"bit_or(if(place = {i}, bit, 0)) AS bits_{i}")
                for i in table_indexes
            ),
        )
        .selectExpr(
            "tally",
            key_column,
            f"coalesce(text, string({key_column})) AS value",
            f"explode(CASE tally {when_clauses} END) AS (number, row_count)",
        )
        .filter("row_count > 0")
    )


def find_failing_values(checks: Sequence[Check], read_table: TableReader) -> DataFrame:
    """Return each failing ``value`` as a string, with its check ``number`` and ``row_count``."""
    read_table, grouped_checks = cache(read_table), defaultdict(dict)
    for index, check in enumerate(checks):
        grouped_checks[check.column if _is_cross_row_check(check) else index][
            index
        ] = check
    groups = dict(
        enumerate(_CheckGroup(group, read_table) for group in grouped_checks.values())
    )

    violations = materialize(
        _find_violations(
            _extract_checked_values(groups, read_table),
            groups,
            "word",
            _CheckGroup.faults,
        )
    )
    failing_values = violations.filter("word IS NULL")
    failing_words = violations.filter("word IS NOT NULL")
    if failed_groups := {
        i: groups[i] for (i,) in failing_words.select("tally").distinct().collect()
    }:
        candidates = KeySet(failing_words.select("word")).rows_in(
            _extract_checked_values(failed_groups, read_table)
        )
        failing_values = failing_values.union(
            _find_violations(candidates, failed_groups, "key", _CheckGroup.failures)
        )
    return failing_values.selectExpr(
        "value", "number", "bigint(row_count) AS row_count"
    )


def _check_metadata(checks: Sequence[Check]) -> Column:
    """Look up the table, column and check names, using ``number`` as an index into ``checks``."""
    structs = ", ".join(
        f"struct({c.table!r} AS table_name, {c.column!r} AS column_name, {c.kind!r} AS check_name)"
        for c in checks
    )
    return expr(f"get(array({structs}), number)")


def summarize_checks(checks: Sequence[Check], failing_values: DataFrame) -> DataFrame:
    """Summarize each check as its ``failing_rows``, distinct ``failing_values`` and ``passed``."""
    all_checks = failing_values.sparkSession.range(len(checks), numPartitions=1)
    return (
        failing_values.unionByName(
            all_checks.selectExpr("int(id) AS number"), allowMissingColumns=True
        )
        .groupBy("number")
        .agg(
            zeroifnull(F.sum("row_count")).alias("rows"), count("value").alias("found")
        )
        .withColumn("names", _check_metadata(checks))
        .selectExpr(
            "names.*",
            "rows AS failing_rows",
            f"if(names.check_name = '{NOT_NULL}', 0, found) AS failing_values",
            "rows = 0 AS passed",
        )
    )


def failing_rows(
    checks: Sequence[Check], read_table: TableReader, failing_values: DataFrame
) -> dict[str, DataFrame]:
    """Return each stored table's failing rows, tagged with ``column_name`` and ``check_name``.

    A row appears once per check it fails. Only failed checks are re-evaluated, so a table that
    passes is not scanned.
    """
    failed_indexes = sorted(
        row.number for row in failing_values.select("number").distinct().collect()
    )

    def find_table_failures(table: str) -> DataFrame:
        df = read_table(table)
        indexes = [i for i in failed_indexes if checks[i].table == table]
        exprs = [
            f"{index}, string({_checked_value_sql(checks[index])})" for index in indexes
        ]
        if not exprs:
            return df.limit(0).selectExpr("'' AS column_name", "'' AS check_name", "*")
        candidates = (
            df.selectExpr(
                "*", f"stack({len(exprs)}, {', '.join(exprs)}) AS (number, value)"
            ).filter("value IS NOT NULL")
            # Exact duplicates differ only by position, which is deterministic for stored files.
            .withColumn("_position", monotonically_increasing_id())
        )
        return (
            salted_join(
                candidates,
                failing_values,
                ["number", "value"],
                ["_position"],
                "left_semi",
            )
            .withColumn("names", _check_metadata(checks))
            .select("names.column_name", "names.check_name", *df.columns)
        )

    return {
        table: find_table_failures(table)
        for table in dict.fromkeys(check.table for check in checks)
    }
