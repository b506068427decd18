"""Explicit schemas for the raw sources. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()

RAW_FACTOR_COLUMNS = tuple(
    f"contributing_factor_vehicle_{vehicle}" for vehicle in range(1, 6)
)

_CRASH_REPORT_FIELDS = {
    "collision_id": _LONG,
    "crash_date": _TEXT,
    "crash_time": _TEXT,
    "latitude": _DOUBLE,
    "longitude": _DOUBLE,
    "borough": _TEXT,
    "on_street_name": _TEXT,
    "cross_street_name": _TEXT,
    **dict.fromkeys(RAW_FACTOR_COLUMNS, _TEXT),
    "number_of_persons_injured": _INT,
    "number_of_persons_killed": _INT,
}

# Centerline attributes. The shapefile format truncates field names to 10 characters.
CENTERLINE_ATTRIBUTES = {
    "rw_type": _INT,
    "number_tra": _INT,
    "posted_spe": _INT,
    "trafdir": _TEXT,
    "full_stree": _TEXT,
    "boroughcod": _INT,
    "bike_lane": _INT,
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SOURCE_SCHEMAS = {
    "collisions": _build_schema(**_CRASH_REPORT_FIELDS),
    "collision_updates": _build_schema(
        update_id=_LONG,
        published_at=TimestampNTZType(),
        is_deleted=BooleanType(),
        **_CRASH_REPORT_FIELDS,
    ),
    "street_segments": _build_schema(
        fid=_LONG, physicalid=_LONG, geom=_TEXT, **CENTERLINE_ATTRIBUTES
    ),
    "street_segment_edits": _build_schema(
        edit_id=_LONG,
        physicalid=_LONG,
        effective_date=DateType(),
        is_retired=BooleanType(),
        geom=_TEXT,
        **CENTERLINE_ATTRIBUTES,
    ),
    "street_segment_archive": _build_schema(
        archive_id=_LONG,
        physicalid=_LONG,
        replaced_on=DateType(),
        geom=_TEXT,
        **CENTERLINE_ATTRIBUTES,
    ),
    "pavement_ratings": _build_schema(
        oftcode=_TEXT,
        the_geom=_TEXT,
        systemrating=_DOUBLE,
        nonratingreason=_TEXT,
        boroughname=_TEXT,
        onstreetname=_TEXT,
        road_type=_TEXT,
        inspectiontime=_TEXT,
    ),
    "traffic_counts": _build_schema(
        request_id=_LONG,
        physicalid=_LONG,
        counted_at=TimestampNTZType(),
        direction=_TEXT,
        volume=_INT,
    ),
    "street_permits": _build_schema(
        permit_id=_LONG,
        permit_type=_TEXT,
        boroughname=_TEXT,
        onstreetname=_TEXT,
        work_start_date=DateType(),
        work_end_date=DateType(),
        wkt=_TEXT,
        stipulations=_TEXT,
    ),
    "collision_csv_lines": _build_schema(
        line_id=_LONG, file_name=_TEXT, line_text=_TEXT
    ),
    "centerline_shapefiles": _build_schema(
        file_id=_LONG, file_name=_TEXT, shp_bytes=BinaryType(), dbf_bytes=BinaryType()
    ),
}
