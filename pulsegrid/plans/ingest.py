"""Ingest upstream deliveries into the point store: initial load and incremental upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.fields import PUBLISHED_FIELDS, Fields
from pulsegrid.operators.deliveries import (
    accepted_shots,
    rejected_shots,
    validate_deliveries,
)
from pulsegrid.operators.filters import union_selections
from pulsegrid.sources import schemas
from pulsegrid.sources.deletions import ROW_ADDRESS_COLUMNS
from pulsegrid.sources.store import PointStore
from pulsegrid.sources.tables import scan
from pulsegrid.staging import materialize, materialize_as_parquet

_MERGE_METRIC_COLUMNS = (
    "n_before",
    "n_removed",
    "n_updated",
    "n_inserted",
    "n_after",
    "rh95_sum",
)


def ingest_granules(
    spark: SparkSession,
    heights_path: str,
    canopy_path: str,
    store_dir: str,
    fields: Fields = PUBLISHED_FIELDS,
) -> PointStore:
    """Validate, encode and tile both products into a store. Rejected shots go to its ``quarantine`` table."""
    heights = scan(spark, schemas.RAW_HEIGHTS, heights_path)
    canopy = scan(spark, schemas.RAW_CANOPY, canopy_path)
    validated = materialize_as_parquet(validate_deliveries(heights, canopy, fields))
    store = PointStore(spark, store_dir, fields=fields)
    store.publish(
        accepted_shots(validated, fields),
        "ingest",
        quarantine=rejected_shots(validated),
    )
    return store


def merge_deliveries(
    store: PointStore,
    heights: DataFrame,
    canopy: DataFrame,
    fields: Fields = PUBLISHED_FIELDS,
) -> DataFrame:
    """Upsert new and reprocessed shots by shot number, and report the changes per tile-year.

    A reprocessed shot may have moved, so it is looked up in every partition whose shot number range covers it.
    Matched rows are marked as deleted and incoming rows are appended, so existing rows are never rewritten, and
    the report is derived from the index. Rejected shots are quarantined and do not delete existing rows.
    """
    keys, index_before = store.keys, store.index()
    validated = materialize_as_parquet(validate_deliveries(heights, canopy, fields))
    incoming = accepted_shots(validated, fields)
    replaced = materialize(
        store.find(incoming.select("shotnumber")).select(
            *keys, "shotnumber", "rh95", *ROW_ADDRESS_COLUMNS
        )
    )
    store.amend(replaced, incoming, "merge", quarantine=rejected_shots(validated))

    existing_shots = replaced.select(
        "shotnumber", F.lit(True).alias("known")
    ).distinct()
    upserted = incoming.join(existing_shots, "shotnumber", "left")
    is_update = F.col("known").isNotNull().cast("bigint")
    metrics = union_selections(
        index_before.select(*keys, F.col("n_points").alias("n_before")),
        replaced.select(*keys, F.lit(1).alias("n_removed")),
        upserted.select(
            *keys, is_update.alias("n_updated"), (1 - is_update).alias("n_inserted")
        ),
        store.index().select(*keys, F.col("n_points").alias("n_after"), "rh95_sum"),
    )
    return metrics.groupBy(*keys).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in _MERGE_METRIC_COLUMNS
        )
    )
