"""Edge-case test rows. All data is synthetic, including the malformed JSON and binary values."""

from __future__ import annotations

import cmath
import math
import struct

from tests.rows import (
    DAY,
    MID_2020,
    area,
    delta_time_to_datetime,
    canopy_row,
    geo_point,
    height_row,
    rectangle,
    ring,
    shot,
    site,
    utc,
)

NAN, INF = math.nan, math.inf
PREFIX = "lidar/ard/level2/points_v2/"

SHOTS = [
    # A grid of points on the edges and vertices of the areas below, and on cell and tile boundaries.
    *(
        shot(x / 2, y / 2, MID_2020 + x * DAY + y)
        for x in range(-6, 13)
        for y in range(-6, 13)
    ),
    # Invalid coordinates, the poles, and points within a few metres on either side of the antimeridian.
    shot(NAN, 1),
    shot(200, 1),
    shot(1, -95),
    shot(INF, INF, lon=-180, lat=-90),
    shot(10, 90),
    shot(-170, 89.9999, MID_2020 + 40 * DAY),
    shot(179.99995, 3),
    shot(-180, 3, MID_2020 + 30 * DAY),
    # Rows in the wrong tile or year partition, or with a tile corner that is not a multiple of five.
    shot(17.5, 6.5, lon=10, year=2021),
    shot(17.5, 6.5, lon=13, lat=2, year=2022),
    shot(1, 1, lon=-5),
    # Floating-point error: dividing these coordinates by 0.1 or 0.01 lands just below or above an integer.
    *(shot(value, value) for value in (0.3, 1.7, 12.1, 0.07, 0.29, -0.0)),
    # Data skew: many shots at one position, including duplicates, and a dense cluster nearby.
    *(
        shot(2.25, 2.25, shotnumber=2**58 + n % 150, rh95=12000 + n % 3)
        for n in range(300)
    ),
    *(shot(2.26 + n % 30 * 1e-5, 2.26 + n // 30 * 1e-5) for n in range(900)),
    # Consecutive shot numbers across block boundaries, across zero, and at the int64 limits.
    *(
        shot(40, 40, shotnumber=start + n)
        for start in (-3, 2**20 - 2, 2**42 - 2, 2**63 - 5, -(2**63))
        for n in range(5)
    ),
    # Gaps of exactly 600 and 601 seconds, a year boundary, a time before the epoch, and an unknown beam.
    *(shot(60, 60, 94_694_400 + offset) for offset in (-600, 0, 601, -1)),
    shot(60, 60, -1, beamname=9),
    # One value at exactly three standard deviations, and extremes that overflow narrow integer types.
    *(shot(70, 10, elev_lowestmode=1000 if n else 7777) for n in range(10)),
    *(
        shot(71, 10, elev_lowestmode=value)
        for value in (*range(40), 2**31 - 1, 500_000, 900, -400)
    ),
    shot(
        72,
        10,
        rh95=32767,
        rh95_a1=-32767,
        elev_lowestmode=2**31 - 1,
        elev_lowestmode_a1=1 - 2**31,
    ),
    # Connected chains of forest and tall-canopy shots crossing the equator, prime meridian and block boundaries.
    *(shot(-20.47 - n * 0.0009, n * 0.0002 - 0.01) for n in range(100)),
    *(shot(n / 100 + 0.005, 30.005 + n / 100) for n in range(-150, 150)),
]

_STAR_VERTICES = [
    (1 + vertex.real, 1 + vertex.imag)
    for vertex in (cmath.rect(1.5 + n % 2, n * math.pi / 200) for n in range(400))
]
_POINT_GEOJSON = '{"type": "Point", "coordinates": [1, 2]}'

AREAS = [
    area("Polygon", [rectangle(-2, -2, 2, 2), rectangle(-1.5, -1.5, 1.5, 1.5)]),
    area(
        "Polygon",
        [ring((0, 0), (2, 0), (0, 2), (2, 2))],
        start_ts=delta_time_to_datetime(MID_2020),
        end_ts=delta_time_to_datetime(MID_2020 + 3 * DAY + 0.5),
    ),
    area(
        "MultiPolygon",
        [[rectangle(0, 0, 1.5, 1.5)], [rectangle(1, 1, 2.5, 2.5)]],
        years=[2020, None, 2020],
    ),
    area(
        "Polygon",
        [ring((4, 4), (6, 4), (6, 4.5), (4.5, 4.5), (4.5, 6), (4, 6))],
        end_ts=utc(2021, 6, 1),
    ),
    area(
        "Polygon",
        [rectangle(5, 0, 6, 1)],
        start_ts=utc(2020, 1, 1),
        end_ts=utc(2020, 12, 31, 23, 59, 59),
    ),
    area("Polygon", [ring(*_STAR_VERTICES)], years=[2020]),
    area("Polygon", [rectangle(2.26, 2.26, 2.2601, 2.2602)]),
    area(
        "Polygon",
        [
            ring(
                (0.005, 0.005),
                (0.105, 0.005),
                (0.055, 0.055),
                (0.105, 0.105),
                (0.005, 0.105),
            )
        ],
    ),
    area(
        "Polygon",
        [ring((0, 0.5), (1, 0.5), (3, 0.5))],
        start_ts=utc(2021, 3, 9),
        end_ts=utc(2021, 3, 2),
    ),
    area("Polygon", [rectangle(179.5, 2, 180, 4)], years=[]),
    area("Polygon", [rectangle(9.5, 89.5, 10, 90)]),
    area("Polygon", [[[0, 0, 5], [1, 0], [1, 1], [0, 0, 7]]]),
    area("Point", [0, 0]),
    area("Point", [-180, -90]),
    area("LineString", [[-3, 0.004], [-3, 0.004], [6, 0.004], [6, 6]]),
    area("LineString", [[2.25, 2.255], [2.25, 2.255]]),
    area("LineString", [[0, 0]]),
    area("Polygon", [[[0, 0], [1, 0], [1, 1], [0, 1]]]),
    area("MultiPolygon", [[rectangle(0, 0, 1, 1)], []]),
    area("Polygon", rectangle(0, 0, 1, 1)),
    *(
        area("Point", coords)
        for coords in (
            [],
            [1],
            ["1", "2"],
            [1, None],
            [[1, 2]],
            [181, 0],
            "[1, 2]",
            [True, 1],
        )
    ),
    *(
        area("Point", [], geojson=text)
        for text in (
            f"{_POINT_GEOJSON} x",
            f"[{_POINT_GEOJSON}]",
            f"{_POINT_GEOJSON},{_POINT_GEOJSON}",
            f"{_POINT_GEOJSON}]",
        )
    ),
    *(
        area("Point", [], geojson=text)
        for text in (
            "",
            "null",
            "5",
            "{}",
            '{"type": 5}',
            _POINT_GEOJSON.replace('"', "'"),
        )
    ),
    area("Point", [1, 2], srid=None),
]

SITES = [
    *(site(0.0, 0.0, radius) for radius in (0.0, 0.5, 2.5, -1.0, NAN, None)),
    site(2.25, 2.25, 0.0, surveyed_at=delta_time_to_datetime(MID_2020 + 0.5)),
    site(2.2601, 2.2601, 0.00005, surveyed_at=delta_time_to_datetime(MID_2020 - 0.5)),
    site(-4.0, -3.0, 1.0),
    site(180.0, 3.0, 0.01, list_id=900_002),
    site(-30.0, -30.0, INF, list_id=900_002),
    site(None, 1.0, 1.0),
]

PROBES = [
    {
        "probe_id": 100 + n,
        "lon": lon,
        "lat": lat,
        "radius_deg": radius,
        "start_ts": start,
        "end_ts": end,
    }
    for n, (lon, lat, radius, start, end) in enumerate(
        [
            (
                0.0,
                0.0,
                1.0,
                delta_time_to_datetime(MID_2020),
                delta_time_to_datetime(MID_2020 + 2 * DAY),
            ),
            (0.5, 0.5, 0.0, utc(2019, 1, 1), utc(2024, 1, 1)),
            (0.5, 0.5, -0.1, utc(2019, 1, 1), utc(2024, 1, 1)),
            (0.5, 0.5, NAN, utc(2019, 1, 1), utc(2024, 1, 1)),
            (181.0, 3.0, 1.5, utc(2019, 1, 1), utc(2024, 1, 1)),
            (1.0, 1.0, 1.0, utc(2020, 7, 30), utc(2020, 7, 1)),
        ]
    )
]

LAYOUTS = [
    {
        "layout_id": 100 + n,
        "key_kind": kind,
        "cell_lon": width,
        "cell_lat": height,
        "time_grain": grain,
    }
    for n, (kind, width, height, grain) in enumerate(
        [
            ("grid", 0, 1, "none"),
            ("grid", 1, NAN, "year"),
            ("named", 0.5, 0.5, "year"),
            ("other", 2, 2, "week"),
        ]
    )
]

RAW_HEIGHTS = [
    # Rounding ties, and values on both sides of each storage type limit.
    *(
        height_row(n, rh95=value)
        for n, value in enumerate(
            (0.00025, -0.00025, 3.2767, 3.27675, -3.2767, -3.2768, INF)
        )
    ),
    *(
        height_row(10 + n, elev_lowestmode=z)
        for n, z in enumerate((0.125, -0.125, 0.004999999999999999, 1e300))
    ),
    *(
        height_row(20 + n, sensitivity=value)
        for n, value in enumerate((0.95, 0.9499, NAN, INF, None))
    ),
    *(
        height_row(30 + n, delta_time=value)
        for n, value in enumerate((0.0, 1e9, -0.5, NAN, INF))
    ),
    *(
        height_row(40 + n, solar_elevation=value)
        for n, value in enumerate((-9999.0, NAN, -0.0, -INF))
    ),
    height_row(50, 1),
    height_row(50, 2, beam=" 0101"),
    height_row(51, longitude=180.0, latitude=-90.0),
    height_row(52, longitude=INF),
    *(height_row(number) for number in range(60, 66)),
]

RAW_CANOPY = [
    canopy_row(60, day=7),
    canopy_row(60, day=-7),
    canopy_row(61, day=7 + 1e-8),
    *(
        canopy_row(62 + n, num_detectedmodes=value)
        for n, value in enumerate((254, 255, -1, -9999))
    ),
    canopy_row(70),
]

_EDGE_CASE_PATH = (
    f"{PREFIX}salon=1/lon=-5/lon=10/year=x/é {'long ' * 60}+%41.v2.shots.parquet"
)

GEO_POINTS = [
    geo_point("no_folder.parquet", 1, 1),
    geo_point(
        _EDGE_CASE_PATH, -3, 4, geometry=struct.pack(">BIdd", 0, 1, -3, 4), rh95=-32768
    ),
    geo_point(
        _EDGE_CASE_PATH,
        -2.5,
        4,
        geometry=struct.pack("<BIdd", 1, 1, 5e-324, -0.0),
        rh95=32767,
    ),
    geo_point(
        _EDGE_CASE_PATH, -2.7, 4, geometry=struct.pack("<BIdd", 0, 1, 1, 2), rh95=1
    ),
    geo_point(_EDGE_CASE_PATH, NAN, 4, geometry=struct.pack("<BIdd", 1, 1, 1, 4)),
    geo_point(
        f"{PREFIX}off_the_globe_shots.parquet",
        190,
        0,
        geometry=struct.pack("<BIdd", 1, 1, INF, 0),
    ),
]

BUCKET_OBJECTS = [
    {"object_name": name, "size_bytes": 3, "modified_at": utc(2024, 1, 1)}
    for name in (_EDGE_CASE_PATH, f"{PREFIX}off_the_globe_shots.parquet")
]

EDGE_CASE_ROWS = {
    "shots": SHOTS,
    "areas": AREAS,
    "sites": SITES,
    "probes": PROBES,
    "layouts": LAYOUTS,
    "raw_heights": RAW_HEIGHTS,
    "raw_canopy": RAW_CANOPY,
    "geo_points": GEO_POINTS,
    "bucket_objects": BUCKET_OBJECTS,
}
