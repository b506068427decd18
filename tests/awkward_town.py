"""Test data for a small town that covers the edge cases in every source. All of it is synthetic,
including the deliberately corrupted geometry and CSV text."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import product

from tests.support import (
    make_crash,
    make_deletion,
    make_segment_edit,
    line,
    make_segment,
    update,
)

BLOCKS = 5
FACTORS = [
    *[
        "Speeding",
        "Speeding",
        "Glare",
        "Drink",
        "Unspecified",
        "Unspecified",
        None,
        None,
        "",
    ],
    *[
        "unspecified",
        "Unspecified ",
        'Door "opened", late',
        "Vélo",
        "Vélo",
        "～",
        "🚗",
    ],
]
DATES = [
    *[
        "2/29/2020",
        "02/29/2021",
        "13/01/2020",
        "1/1/20",
        "2020-01-01",
        " 1/1/2020",
        "1/1/2020\n",
    ],
    *["00/10/2020", "١/١/٢٠٢٠", "", None],
]
TIMES = [
    "0:00",
    "23:59",
    "24:00",
    "8:5",
    "08:05",
    "8:05",
    "8:60",
    "8:05 ",
    "noon",
    "",
    None,
]
INVALID_COORDINATES = [
    *[
        (None, 40.0),
        (-74.0, None),
        (None, None),
        (0.0, 0.0),
        (-0.0, 0.0),
        (40.0, -74.0),
    ],
    *[
        (math.nan, 40.0),
        (-74.0, math.inf),
        (1e300, -1e300),
        (-207.6, 40.0),
        (180.0004, 10.0),
    ],
    *[(-74.004, 40.003), (-74.03, 40.001), (-74.2, 40.0)],
]
EDGE_CASE_WKT_LINES = [
    "linestring(-74.002 40,-74 40)",
    " LineString\t(\n-74.002  40.0 , -74.002 +40.002 ) ",
    "MULTILINESTRING ((-74.002 40.002, -74.0 40.002))",
    "MULTILINESTRING((-73.99 40.02,-73.989 40.02) , (-73.984 40.02,-73.983 40.02))",
    "LINESTRING (-73.995 40.02, -73.994 40.021, -73.996 40.021, -73.995 40.02)",
    "LINESTRING (-73.998 40.002, -73.998 40.002)",
    "LINESTRING (-73.998 40.0, -73.998 40.0, -74.0 40.0)",
    "LINESTRING (-74.000012 40.004, -74.002 40.004)",
    "LINESTRING (-74.000032 40.004, -74.001 40.005)",
    "LINESTRING (-73.98 39.9, -73.7 40.2)",
    "LINESTRING (0.00001 -0.0, 0.001 .001)",
    "LINESTRING (0.00001 0, -0.001 0.001)",
    "LINESTRING (179.999 10, 180 10)",
    line(*[(-73.97 + step * 1e-5, 40.03 + step % 2 * 1e-5) for step in range(1200)]),
    *[
        "LINESTRING (-74 40)",
        "LINESTRING EMPTY",
        "LINESTRING (-74 40, -73.9 4",
        "POINT (-74 40)",
    ],
    *["LINESTRING (-74 40 1, -73 40 1)", "LINESTRING (984250 190000, 984300 190100)"],
    *["LINESTRING (-74 90.1, -73 40)", "LINESTRING (NaN 40, -73 40)", "", None],
]
CSV_LINES = [
    "COLLISION_ID,CRASH DATE",
    '1,7/4/2014,8:05,40.5,-74.25,BRONX,"Door ""opened"", late",,,,,1.0,0',
    '"2","7/4/2014","","40","-74",""," padded ","","","","","2.5","-3.5"',
    "3,7/4/2014,,40.5,-74.25,,back\\slash,,,,,,",
    "3,7/4/2014,,40.5,-74.25,,back\\slash,,,,,,",
    '999999999999999999,7/4/2014,,0,0,,"""",,,,,999999999.5,0.51',
    '4,7/4/2014,,40.5,-74.25,,"ends in \\",,,,,0,0',
    "5,7/4/2014,,40.5,-74.25,, ,,,,,0,0",
    '6,7/4/2014,,40.5,-74.25,,"unclosed,,,,,0,0',
    '7,7/4/2014,,40.5,-74.25,,mid"quote,,,,,0,0',
    '8,7/4/2014,,40.5,-74.25,,"after"wards,,,,,0,0',
    *[
        "9,7/4/2014,,40.5,-74.25,,,,,,,0",
        "10,7/4/2014,,40.5,-74.25,,,,,,,0,0,",
        " ",
        "",
        None,
    ],
    *[
        ",7/4/2014,,40.5,-74.25,,,,,,,0,0",
        "#11,7/4/2014,,40.5,-74.25,,,,,,,0,0",
        ",,,,,,,,,,,,",
    ],
    *[
        "1234567890123456789,7/4/2014,,40.5,-74.25,,,,,,,0,0",
        "12,2/30/2014,,,,,,,,,,two,0",
    ],
    *["13,7/4/2014,,40.,-74.25,,,,,,,0,0", "14,7/4/2014,,,-74.25,,,,,,, 1,0"],
    '15,7/4/2014,,"",-74.25,,,,,,,0,0',
]


def get_intersection_coords(grid_x, grid_y):
    return round(-74 + grid_x * 0.002, 7), round(40 + grid_y * 0.002, 7)


def _random_design_attributes(rng):
    return {
        "rw_type": rng.choice([1, 1, 1, 1, 1, 1, 2, 2, 8, 9, 10, 3, 0, 15, None]),
        "number_tra": rng.choice([1, 2, 2, None]),
        "posted_spe": rng.choice([25, 25, 40, None]),
        "trafdir": rng.choice(["FT", "TF", "TW", "NV", "tw", "", None]),
        "boroughcod": rng.choice([1, 5, 5, 5, -1, None]),
        "bike_lane": rng.choice([None, None, None, None, 1, 2, 9, 12]),
    }


def _random_street_name(rng):
    number = rng.randrange(BLOCKS)
    spellings = [
        f"{number} ST",
        f" {number}  street ",
        f"é{number} Avenue",
        f"É{number} AVE",
    ]
    return rng.choice([*spellings, *spellings, "STREET", "HIGHROAD", "  ", "", None])


def _generate_segments(rng):
    streets = []
    for grid_x, grid_y in product(range(BLOCKS), repeat=2):
        streets.append(
            (
                line(
                    get_intersection_coords(grid_x, grid_y),
                    get_intersection_coords(grid_x + 1, grid_y),
                ),
                f"{grid_y} ST",
            )
        )
        name = rng.choice([f"É{grid_x} AVE"] * 5 + [f"é{grid_x} avenue", "", None])
        streets.append(
            (
                line(
                    get_intersection_coords(grid_x, grid_y + 1),
                    get_intersection_coords(grid_x, grid_y),
                ),
                name,
            )
        )
    grid = [
        make_segment(segment_id, *street, **_random_design_attributes(rng))
        for segment_id, street in enumerate(streets, 1)
    ]
    edge_cases = [
        make_segment(segment_id, geom, f"ODD {segment_id} RD")
        for segment_id, geom in enumerate(EDGE_CASE_WKT_LINES, 100)
    ]
    duplicates = [
        grid[3],
        grid[4] | {"rw_type": 14},
        grid[5] | {"geom": None},
        edge_cases[-1],
    ]
    duplicates += [grid[6] | {"physicalid": None}, grid[7] | {"physicalid": 2**40}]
    rows = grid + edge_cases + duplicates + [grid[8] | {"physicalid": -5}]
    rng.shuffle(rows)
    return [row | {"fid": fid} for fid, row in enumerate(rows)]


def _random_coordinates(rng):
    lon, lat = get_intersection_coords(rng.randrange(BLOCKS), rng.randrange(BLOCKS))

    def jitter(lon, lat, stddev):
        return round(rng.gauss(lon, stddev), 9), round(rng.gauss(lat, stddev), 9)

    return rng.choice(
        [
            *[(-73.99907, 40.00003)] * 3,
            *[jitter(lon, lat, 0.0007)] * 3,
            *[jitter(*get_intersection_coords(2, 2), 0.0003)] * 3,
            (lon, lat),
            jitter(-73.989, 40.02, 0.002),
            *[rng.choice(INVALID_COORDINATES)] * 2,
        ]
    )


def _generate_collision(rng, collision_id, years):
    valid_date = (
        f"{rng.choice([1, 12]):02}/{rng.choice([1, 2, 31])}/{rng.choice(years)}"
    )
    return make_crash(
        collision_id,
        *_random_coordinates(rng),
        injured=rng.choice([0, 0, 0, 1, 1, 2, 3, -7, None]),
        killed=rng.choice([0] * 12 + [1, 1, -1, None]),
        factors=rng.choices(FACTORS, k=rng.randint(1, 5)),
        crash_date=valid_date if rng.random() < 0.9 else rng.choice(DATES),
        crash_time=rng.choice(TIMES + [f"{rng.randrange(24)}:30"] * 8),
        borough=rng.choice(
            ["MANHATTAN", " Staten  Island ", "Unknown", "Oz", " ", "", None]
        ),
        on_street_name=_random_street_name(rng),
        cross_street_name=_random_street_name(rng),
    )


def _generate_collisions(rng):
    rows = [
        _generate_collision(rng, collision_id, [2021, 2023, 2024, 2025])
        for collision_id in range(1, 700)
    ]
    duplicates = [
        row | {"collision_id": 2**41 + i} for i, row in enumerate(rows[:30] + rows[:9])
    ]
    return [
        *rows,
        *duplicates,
        make_crash(
            -1, *get_intersection_coords(1, 1), injured=2**31 - 1, killed=2**31 - 1
        ),
    ]


def _generate_collision_updates(rng):
    rows = []
    for update_id in range(1, 300):
        collision_id = rng.choice([rng.randrange(640, 760), 2**41 + rng.randrange(60)])
        published_at = datetime(2026, 1, 1) + timedelta(hours=rng.randrange(240))
        upsert = update(
            update_id,
            _generate_collision(rng, collision_id, [2025, 2026]),
            published_at=published_at,
        )
        deletions = [
            make_deletion(update_id, collision_id),
            upsert | {"is_deleted": True},
        ]
        rows.append(rng.choice([upsert] * 10 + deletions))
    rows += rows[::9]
    rng.shuffle(rows)
    return rows


def _generate_segment_edits(rng, segments):
    rows = []
    for edit_id in range(1, 60):
        segment = rng.choice(segments[:20]) | _random_design_attributes(rng)
        segment["physicalid"] = rng.choice(
            [segment["physicalid"] or 1] * 5 + [900, 901]
        )
        segment["geom"] = rng.choice([segment["geom"], rng.choice(segments)["geom"]])
        rows.append(
            make_segment_edit(
                edit_id, rng.randint(1, 4), segment, is_retired=rng.random() < 0.2
            )
        )
    return rows


def _generate_archive(rng, segments):
    dates = [date(2021, 1, 1), date(2023, 1, 2), date(2024, 1, 1), date(2026, 1, 2)]
    rows = []
    for archive_id in range(50):
        segment = rng.choice(segments[:20]) | _random_design_attributes(rng)
        segment = rng.choice([segment] * 9 + [{}]) | {
            "physicalid": segment["physicalid"] or 902
        }
        rows.append(
            segment | {"archive_id": archive_id, "replaced_on": rng.choice(dates)}
        )
    return rows


def _generate_inspections(rng, segments):
    full_street_wkt = line((-74.0, 40.00205), (-73.99, 40.00193))
    rows = []
    for _ in range(200):
        date_hour = f"{rng.choice([2020, 2023, 2024])}-01-0{rng.randint(1, 2)} 1{rng.randint(0, 1)}"
        invalid_timestamps = [
            "2023-02-30 10:00:00",
            "2023-01-01 24:00:00",
            "2023-1-1 10:00:00",
            "",
            None,
        ]
        rows.append(
            {
                "oftcode": rng.choice(["1", "", None]),
                "the_geom": rng.choice(
                    [rng.choice(segments)["geom"]] * 5 + [full_street_wkt]
                ),
                "systemrating": rng.choice(
                    [0, 0.5, 3, 4.9, 5, 7, 9, 11, -2, math.nan, None]
                ),
                "boroughname": rng.choice(["Manhattan", " staten  Island", "", None]),
                "onstreetname": _random_street_name(rng),
                "inspectiontime": rng.choice(
                    [f"{date_hour}:00:00"] * 20 + invalid_timestamps
                ),
            }
        )
    return rows + rows[:10]


def _generate_traffic_counts(rng):
    rows = []
    for segment_id, direction in product(
        [1, 3, 5, 7, 105, 123, 999, None], ["NB", "nb", None]
    ):
        for hour in range(rng.choice([20, 72, 72])):
            reading = {
                "request_id": rng.randrange(3),
                "physicalid": segment_id,
                "direction": direction,
                "counted_at": datetime(2024, 3, 9) + timedelta(hours=hour),
            }
            volumes = rng.choices([*range(40), -1, None], k=rng.randint(1, 2))
            rows += [reading | {"volume": volume} for volume in volumes]
    return [*rows, rows[0] | {"counted_at": None}]


def _generate_permits(rng):
    dates = [
        date(2021, 1, 1),
        date(2023, 1, 2),
        date(2023, 12, 31),
        date(2024, 1, 1),
        None,
    ]
    return [
        {
            "permit_id": permit_id,
            "boroughname": rng.choice(
                ["MANHATTAN", "Staten Island ", "Staten Island", None]
            ),
            "onstreetname": _random_street_name(rng),
            "work_start_date": rng.choice(dates),
            "work_end_date": rng.choice([*dates, date(2025, 1, 1), date(9999, 12, 31)]),
            "wkt": rng.choice([None] * 9 + EDGE_CASE_WKT_LINES),
        }
        for permit_id in range(120)
    ]


def generate_edge_case_sources(seed=1):
    rng = random.Random(seed)
    segments = _generate_segments(rng)
    file_names = ["plain.csv", "_50% of a+b=c.csv"]
    return {
        "street_segments": segments,
        "collisions": _generate_collisions(rng),
        "collision_updates": _generate_collision_updates(rng),
        "street_segment_edits": _generate_segment_edits(rng, segments),
        "pavement_ratings": _generate_inspections(rng, segments),
        "traffic_counts": _generate_traffic_counts(rng),
        "street_permits": _generate_permits(rng),
        "collision_csv_lines": [
            {"line_id": line_id, "file_name": name, "line_text": text}
            for line_id, (name, text) in enumerate(product(file_names, CSV_LINES))
        ],
        "street_segment_archive": _generate_archive(rng, segments),
    }
