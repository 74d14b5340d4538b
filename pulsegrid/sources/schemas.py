"""Explicit schemas for the input tables, so that reads never rely on schema inference."""

from __future__ import annotations

from pulsegrid.fields import CANOPY_FIELDS, RELATIVE_HEIGHT_COLUMNS, PUBLISHED_FIELDS

SHOTS = ", ".join(
    f"{name} {field.spark_type}" for name, field in PUBLISHED_FIELDS.items()
)

RAW_HEIGHT_MEASURES = ("elev_lowestmode", *RELATIVE_HEIGHT_COLUMNS, "sensitivity")
RAW_CANOPY_MEASURES = tuple(
    name for name, field in CANOPY_FIELDS.items() if field.nodata is not None
)

_DELIVERY_METADATA = (
    "shotnumber bigint, granule_id bigint, revision int, received_at timestamp"
)

RAW_HEIGHTS = f"{_DELIVERY_METADATA}, beam string, " + ", ".join(
    f"{name} double"
    for name in (
        "delta_time",
        "latitude",
        "longitude",
        *RAW_HEIGHT_MEASURES,
        "solar_elevation",
    )
)
RAW_CANOPY = f"{_DELIVERY_METADATA}, " + ", ".join(
    f"{name} {'double' if field.scale < 1 else field.spark_type}"
    for name, field in CANOPY_FIELDS.items()
)
GEO_FILE = "shotnumber bigint, delta_time bigint, longitude double, latitude double, rh95 smallint, geometry binary"
GEO_POINTS = f"object_name string, {GEO_FILE}"
BUCKET_OBJECTS = "object_name string, size_bytes bigint, modified_at timestamp"
BUCKET_FILES = "object_name string, content binary"
AREAS = (
    "area_id bigint, label string, srid int, geojson string, years array<smallint>, "
    "start_ts timestamp, end_ts timestamp"
)
SITES = "site_id bigint, list_id bigint, lon double, lat double, radius_deg double, surveyed_at timestamp, biomass double"
FIELD_SPECS = (
    "column_name string, description string, unit string, scale double, data_type string, "
    "valid_range string, nodata bigint, source string"
)
LAYOUTS = "layout_id bigint, key_kind string, cell_lon double, cell_lat double, time_grain string"
PROBES = "probe_id bigint, lon double, lat double, radius_deg double, start_ts timestamp, end_ts timestamp"

TABLES = {
    "shots": SHOTS,
    "raw_heights": RAW_HEIGHTS,
    "raw_canopy": RAW_CANOPY,
    "geo_points": GEO_POINTS,
    "bucket_objects": BUCKET_OBJECTS,
    "bucket_files": BUCKET_FILES,
    "mirror_files": BUCKET_FILES,
    "areas": AREAS,
    "sites": SITES,
    "field_specs": FIELD_SPECS,
    "layouts": LAYOUTS,
    "probes": PROBES,
}
