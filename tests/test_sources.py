"""Test the CSV export and shapefile readers. The malformed input files are synthetic."""

import csv
import random
import struct
from itertools import accumulate

import pytest
from pyspark.sql.types import StructType

from kerbline.operators.lineage import materialize
from kerbline.sources import csv_exports, shapefiles
from kerbline.sources.csv_exports import read_csv, write_csv
from kerbline.sources.raw import read_source
from tests.support import assert_same_rows, collect_rows

NOTES_SCHEMA = (
    StructType().add("id", "long").add("note", "string").add("more", "string")
)
DBF_FIELD_WIDTHS = {"full_stree": 20, "extra": 3, "physicalid": 12, "rw_type": 4}
SHAPES = [
    [[(-74.0, 40.0), (-73.5, 40.25)]],
    [],
    [[(1, 1), (2, 2)]],
    [[(0, 0), (1e-5, 1)]] * 2,
]
DBF_RECORDS = [
    (" ", "ÉL PASO ST", "x", "3000000000", "1.0"),
    (" ", "", "", "", "****"),
    ("*", "GONE ST", "", "5", "1"),
    (" ", "  TWIN ST", "", "6", "2"),
]


def build_shp_bytes(shapes):
    body = b""
    for record_number, parts in enumerate(shapes, 1):
        coords = [value for part in parts for vertex in part for value in vertex]
        offsets = list(accumulate(map(len, parts), initial=0))
        record_format = f"<i32xii{len(parts)}i{len(coords)}d"
        record = struct.pack(
            record_format, 3, len(parts), offsets.pop(), *offsets, *coords
        )
        record = record if parts else struct.pack("<i", 0)
        body += struct.pack(">ii", record_number, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 3)
        + body
    )


def build_dbf_bytes(records):
    sizes = 33 + 32 * len(DBF_FIELD_WIDTHS), 1 + sum(DBF_FIELD_WIDTHS.values())
    content = struct.pack("<B3xIHH20x", 3, len(records), *sizes)
    for name, width in DBF_FIELD_WIDTHS.items():
        content += struct.pack("<11sc4xB15x", name.upper().encode(), b"C", width)
    content += b"\r"
    for record in records:
        for value, width in zip(record, [1, *DBF_FIELD_WIDTHS.values()], strict=True):
            content += value.encode().ljust(width)
    return content


def test_reads_centerline_from_shapefile_directory(spark, tmp_path):
    source_dir = tmp_path / "street_segments"
    source_dir.mkdir()
    for name, record_slice in (("north", slice(0, 2)), ("south", slice(2, 4))):
        (source_dir / f"{name}.shp").write_bytes(build_shp_bytes(SHAPES[record_slice]))
        (source_dir / f"{name}.dbf").write_bytes(
            build_dbf_bytes(DBF_RECORDS[record_slice])
        )
    centerline_df = read_source(spark, tmp_path, "street_segments").orderBy("fid")
    assert collect_rows(centerline_df.select("physicalid", "geom")) == [
        (3_000_000_000, "LINESTRING (-74.0 40.0, -73.5 40.25)"),
        (None, None),
        (6, "MULTILINESTRING ((0.0 0.0, 1.0E-5 1.0), (0.0 0.0, 1.0E-5 1.0))"),
    ]
    (source_dir / "west.shp").write_bytes(build_shp_bytes(SHAPES))
    with pytest.raises(ValueError, match="attribute file is missing"):
        read_source(spark, tmp_path, "street_segments")


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    factor_headers = ",".join(
        f"CONTRIBUTING FACTOR VEHICLE {vehicle}" for vehicle in range(1, 6)
    )
    (tmp_path / "collisions.csv").write_text(
        "CRASH DATE,CRASH TIME,BOROUGH,ZIP CODE,LATITUDE,LONGITUDE,NUMBER OF PERSONS INJURED,"
        f"NUMBER OF PERSONS KILLED,{factor_headers},COLLISION_ID\n"
        '07/04/2019,8:05, BRONX ,10451,40.5,-74,2.5,one,"Door ""opened"", late","",,,,7\n'
    )
    (row,) = read_source(spark, tmp_path, "collisions").collect()
    assert row[:6] == (7, "07/04/2019", "8:05", 40.5, -74.0, " BRONX ")
    assert row[6:] == (
        None,
        None,
        'Door "opened", late',
        None,
        None,
        None,
        None,
        2,
        None,
    )


def test_errors_identify_missing_sources_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="collisions.parquet"):
        read_source(spark, tmp_path, "collisions")
    (tmp_path / "collisions.csv").write_text("COLLISION_ID\n1\n")
    with pytest.raises(ValueError, match="crash_date"):
        read_source(spark, tmp_path, "collisions")


@pytest.mark.parametrize(
    "source", ["collisions", "pavement_ratings", "street_segments"]
)
def test_source_round_trips_through_csv(spark, awkward_town, tmp_path, source):
    original_df = read_source(spark, awkward_town, source)
    write_csv(original_df, str(tmp_path / f"{source}.csv"))
    reloaded_df = read_source(spark, tmp_path, source)
    assert_same_rows(reloaded_df, original_df.replace("", None))


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_parses_multiline_records_across_input_splits(spark, tmp_path, small_splits):
    rng = random.Random(1)

    def write_random_csv(filename, characters, *extra_rows):
        notes = [
            "".join(rng.choices(characters, k=rng.randint(1, 9))) for _ in range(300)
        ]
        rows = [*zip(range(150), notes, notes[150:], strict=False), *extra_rows]
        with open(tmp_path / filename, "w", newline="") as file:
            csv.writer(file).writerows([("ID", "NOTE", "MORE"), *rows])
        return rows

    single_line_rows = write_random_csv("clean.csv", 'é ,"\\#')
    assert read_csv(spark, str(tmp_path), NOTES_SCHEMA).rdd.getNumPartitions() > 2
    multiline_rows = write_random_csv(
        "with [breaks].csv", 'é ,"\\#\n\r', (-1, "x\n" * 1500, "end")
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), NOTES_SCHEMA), single_line_rows + multiline_rows
    )


@pytest.fixture
def several_files_and_batches_per_task(spark):
    settings = {
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_line_numbering_requires_no_shuffle(
    spark,
    tmp_path,
    small_splits,
    several_files_and_batches_per_task,
    as_on_a_cluster,
    monkeypatch,
    capsys,
):
    def explain_and_materialize(df, *args):
        df.explain()
        return materialize(df, *args)

    rows = [(row_id, "a\n" * (row_id % 5) + "b", "c") for row_id in range(300)]
    for start, end in ((0, 5), (5, 12), (12, 110), (110, 300)):
        with open(tmp_path / f"{start}.csv", "w", newline="") as file:
            csv.writer(file).writerows([("ID", "NOTE", "MORE"), *rows[start:end]])
    monkeypatch.setattr(csv_exports, "materialize", explain_and_materialize)
    assert_same_rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA), rows)
    _, numbering_plan, join_plan = capsys.readouterr().out.split("== Physical Plan ==")
    assert "Exchange" not in numbering_plan and "SortMergeJoin" not in join_plan


@pytest.mark.parametrize(
    "record", ['1,"open,x', "1,short", "1,too,many,fields", '1,"a"b,c']
)
def test_malformed_record_raises_error(spark, tmp_path, record):
    (tmp_path / "notes.csv").write_text(f"ID,NOTE,MORE\n{record}\n2,a,b\n")
    with pytest.raises(Exception, match="notes.csv holds a malformed record"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).count()


def test_compressed_export_reduces_size_splits_files_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_exports, "ROWS_PER_COMPRESSED_FILE", 500)
    notes = [
        (n, 'two\n"lines"' if n == 700 else "Turn Made Badly", None)
        for n in range(2000)
    ]
    notes_df = spark.createDataFrame(notes, NOTES_SCHEMA).coalesce(1)
    write_csv(notes_df, str(tmp_path / "plain"))
    write_csv(notes_df, str(tmp_path / "packed"), compressed=True)
    uncompressed_sizes, compressed_sizes = (
        [part.stat().st_size for part in (tmp_path / name).glob("part-*")]
        for name in ("plain", "packed")
    )
    assert (
        len(compressed_sizes) == 4
        and sum(compressed_sizes) < sum(uncompressed_sizes) / 4
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "packed"), NOTES_SCHEMA), notes)
