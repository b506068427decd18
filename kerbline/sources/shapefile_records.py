"""Split a shapefile's ``.shp`` and ``.dbf`` bytes into chunks and decode them on executors.

The binary layouts follow the ESRI Shapefile Technical Description (1998) and dBASE III.
"""

import struct
import sys
from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_CODE, _HEADER_BYTES = 9994, 100
_NULL_SHAPE, _POLYLINE = 0, 3
_END_OF_FIELDS, _DELETED = 0x0D, ord("*")


def _split_shape_parts(shape: bytes) -> list[list[tuple[float, float]]]:
    (shape_type,) = struct.unpack_from("<i", shape)
    if shape_type == _NULL_SHAPE:
        return []
    if shape_type != _POLYLINE:
        raise ValueError(f"shape type {shape_type} is not a two-dimensional polyline")
    part_count, vertex_count = struct.unpack_from("<II", shape, 36)
    offsets = [*struct.unpack_from(f"<{part_count}I", shape, 44), vertex_count]
    if offsets[0] != 0 or offsets != sorted(offsets):
        raise ValueError("the pieces of a shape don't divide its vertices")
    coordinates = struct.unpack_from(
        f"<{2 * vertex_count}d", shape, 44 + 4 * part_count
    )
    vertices = list(zip(coordinates[::2], coordinates[1::2], strict=True))
    return [
        vertices[start:end] for start, end in zip(offsets, offsets[1:], strict=False)
    ]


def _record_offsets(shp: bytes, start: int, end: int) -> list[int]:
    """Return each shape record's byte offset plus the end offset, reading only length fields."""
    offsets = [start]
    while offsets[-1] < end:
        offsets.append(
            offsets[-1] + 8 + 2 * struct.unpack_from(">4xI", shp, offsets[-1])[0]
        )
    if offsets[-1] > end:
        raise ValueError("a shape runs past the end of the geometry file")
    return offsets


def _parse_field_slices(header: bytes, record_size: int) -> dict[str, slice]:
    field_slices, position = {}, 1
    for offset in range(32, len(header) - 31, 32):
        if header[offset] == _END_OF_FIELDS:
            break
        name, width = struct.unpack_from("<11s5xB", header, offset)
        field_slices[name.split(b"\0")[0].decode().lower()] = slice(
            position, position + width
        )
        position += width
    if not field_slices or position > record_size:
        raise ValueError("the attribute file is no dBASE file")
    return field_slices


def sheet_parts(sheet: dict, most_records: int) -> Iterator[dict]:
    """Split a shapefile into independently decodable chunks of up to ``most_records`` records."""
    shp, dbf = sheet["shp_bytes"], sheet["dbf_bytes"]
    if shp is None or dbf is None:
        raise ValueError(
            f"the {'geometry' if shp is None else 'attribute'} file is missing"
        )
    file_code, length_words = struct.unpack_from(">i20xI", shp)
    if file_code != _FILE_CODE or not _HEADER_BYTES <= 2 * length_words <= len(shp):
        raise ValueError("the geometry file is cut off or is no shapefile")
    record_count, header_size, record_size = struct.unpack_from("<4xIHH", dbf)
    if header_size + record_count * record_size > len(dbf):
        raise ValueError("the attribute file is cut off")
    offsets = _record_offsets(shp, _HEADER_BYTES, 2 * length_words)
    if len(offsets) != record_count + 1:
        raise ValueError("the two files differ in their number of records")
    for start, end in pairwise(
        [*range(0, max(record_count, 1), most_records), record_count]
    ):
        yield {
            "first_number": start + 1,
            "shapes": shp[offsets[start] : offsets[end]],
            "header": dbf[:header_size],
            "records": dbf[
                header_size + start * record_size : header_size + end * record_size
            ],
        }


def part_features(part: dict) -> Iterator[dict]:
    """Yield the polyline and raw attribute strings of each non-deleted record in a chunk."""
    if part["problem"]:
        raise ValueError(part["problem"])
    shapes, (record_size,) = part["shapes"], struct.unpack_from("<10xH", part["header"])
    field_slices = _parse_field_slices(part["header"], record_size)
    for index, (start, end) in enumerate(
        pairwise(_record_offsets(shapes, 0, len(shapes)))
    ):
        line_parts = _split_shape_parts(shapes[start + 8 : end])
        record = part["records"][index * record_size : (index + 1) * record_size]
        if record[0] != _DELETED:
            attributes = {
                name: record[span].decode() for name, span in field_slices.items()
            }
            yield {
                "record_number": part["first_number"] + index,
                "pieces": line_parts,
                "fields": attributes,
            }


def expand_rows(
    batches: Iterator[pa.RecordBatch],
    expand: Callable[[dict], Iterator[dict]],
    schema: pa.Schema,
    batch_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Flat-map ``expand`` over the input rows and yield the results as Arrow batches.

    A parse error stops the expansion of that input row and emits an error row with ``problem`` set.
    """

    def generate_rows() -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file_metadata = {"file_id": row["file_id"], "file_name": row["file_name"]}
            try:
                yield from (file_metadata | output_row for output_row in expand(row))
            except (ValueError, struct.error) as error:
                yield file_metadata | {"problem": str(error)}

    rows = generate_rows()
    while output_batch := list(islice(rows, batch_rows)):
        yield pa.RecordBatch.from_pylist(output_batch, schema)
