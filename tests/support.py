"""Test helpers for building small source tables and comparing results."""

import math
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.definitions import expand_includes
from kerbline.sources.schemas import RAW_FACTOR_COLUMNS, SOURCE_SCHEMAS


def line(*vertices):
    return f"LINESTRING ({', '.join(f'{lon:.7f} {lat:.7f}' for lon, lat in vertices)})"


def make_segment(segment_id, geom, name="MAIN ST", **columns):
    defaults = {
        "rw_type": 1,
        "number_tra": 2,
        "posted_spe": 25,
        "trafdir": "TW",
        "boroughcod": 1,
    }
    identity_fields = {
        "fid": segment_id,
        "physicalid": segment_id,
        "geom": geom,
        "full_stree": name,
    }
    return identity_fields | defaults | columns


def make_crash(
    collision_id, lon, lat, injured=0, killed=0, factors=("Speeding",), **columns
):
    return {
        "collision_id": collision_id,
        "crash_date": "07/04/2019",
        "crash_time": "8:05",
        "longitude": lon,
        "latitude": lat,
        "number_of_persons_injured": injured,
        "number_of_persons_killed": killed,
        **dict(zip(RAW_FACTOR_COLUMNS, factors, strict=False)),
        **columns,
    }


def update(update_id, report, **columns):
    metadata = {
        "update_id": update_id,
        "published_at": datetime(2026, 1, 5),
        "is_deleted": False,
    }
    return report | metadata | columns


def make_deletion(update_id, collision_id):
    return update(update_id, {"collision_id": collision_id}, is_deleted=True)


def make_segment_edit(edit_id, day, segment, is_retired=False):
    effective_date = date(2026, 1, day)
    return segment | {
        "edit_id": edit_id,
        "effective_date": effective_date,
        "is_retired": is_retired,
    }


def create_source_table(source, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[source]))


def append_source_file(data_dir, source, rows):
    """Atomically add a Parquet file to a source directory so Spark never reads a partial file."""
    source_dir = Path(data_dir) / f"{source}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_source_table(source, rows), source_dir / "_arriving")
    (source_dir / "_arriving").rename(
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )


def write_sources(data_dir, **tables):
    """Write all source tables to a data directory and return its path. Omitted tables are empty."""
    for source in SOURCE_SCHEMAS:
        append_source_file(data_dir, source, tables.get(source, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Expand included SQL definitions and run the query in DuckDB against a data directory."""
    connection = duckdb.connect()
    for source in SOURCE_SCHEMAS:
        path = Path(data_dir) / f"{source}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {source} AS FROM '{file_pattern}'")
    return pa.table(connection.sql(expand_includes(sql)))


def collect_rows(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7f}" for value in row if isinstance(value, float)
    ]


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found, expected):
    """Assert that DataFrames, Arrow tables or tuple lists match in any row order, within float tolerance."""
    found, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (found, expected)
    )
    for left, right in zip(found, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches_reference_sql(found, data_dir, definition):
    assert_same_rows(found, run_sql(data_dir, f"FROM ${{{definition}}}"))


class InjectedFailure(Exception):
    pass


def inject_failure(target, method_name, call):
    """Return a patch context manager that simulates a job crash on the given call (1-based) to a method."""
    original_method = getattr(target, method_name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure("stopped on purpose")
        return original_method(*args, **kwargs)

    return mock.patch.object(target, method_name, fail_on_nth_call)
