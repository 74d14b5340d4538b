"""An external Parquet dataset partitioned by ``lon=/lat=/year=``, queried in place through an index.

The tree is never modified. Executors list it once and read the file footers to build the index. Subsequent reads
open only the files selected from the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StructField, StructType

from pulsegrid.functions.columns import all_of, first_failed_check
from pulsegrid.functions.grid import TILE_BOX, TILE_KEYS
from pulsegrid.functions.names import partition_path, extract_partition_value
from pulsegrid.sources import schemas
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.listing import list_objects
from pulsegrid.sources.remote import Remote
from pulsegrid.sources.row_groups import RowGroupScan, build_zone_maps
from pulsegrid.sources.tables import MAX_PATHS_PER_READ, scan


class TileTree:
    """The files under ``root`` whose names end in ``suffix``, indexed in a separate ``index_dir``.

    ``schema`` defines the columns to read. Selections do not validate partition values: each file is assumed to
    hold only the shots of its tile and year.
    """

    keys = list(TILE_KEYS)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        index_dir: str,
        suffix: str = ".parquet",
        schema: str = schemas.SHOTS,
    ):
        self.dataset = Dataset(spark, index_dir)
        self._remote = Remote.of(spark, root)
        self._suffix = suffix
        self._schema = with_partition_keys(schema)

    def index(self) -> DataFrame:
        """Return the index entries of the valid files."""
        return self.files().where("status = 'ok'")

    def files(self) -> DataFrame:
        """Return the index entry of every data file. The first call on a new ``index_dir`` builds the index.

        An entry has ``dir`` (the path relative to the root), partition keys, ``size_bytes``, ``n_points``, the bounds
        and time range of its tile-year, and a ``status``: ok, no_keys, or unreadable (not a complete Parquet file).
        """
        if not self.dataset.exists():
            self.reindex()
        return self.dataset.read("index")

    def reindex(self) -> None:
        """Rebuild the index after external changes to the tree. Invalid files do not fail the job."""
        listing = list_objects(
            self.dataset.spark, self._remote.base, suffix=self._suffix, hidden=True
        )
        row_groups = build_zone_maps(
            listing.selectExpr("'/' || object_name AS dir", "size_bytes"),
            self._remote,
            strict=False,
        )
        file_stats = row_groups.groupBy("dir", "size_bytes").agg(
            F.sum("n_rows").alias("n_points")
        )
        entries = file_stats.withColumns(
            {key: _parse_partition_key(key) for key in TILE_KEYS}
        )
        has_keys = all_of(F.col(key).isNotNull() for key in TILE_KEYS)
        failure_reason = first_failed_check(
            {"unreadable": F.col("n_points").isNotNull(), "no_keys": has_keys}
        )
        self.dataset.save(
            "index",
            index=with_tile_extent(
                entries.withColumn("status", F.coalesce(failure_reason, F.lit("ok")))
            ),
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the rows of the given index entries (default: all valid ones), including partition columns.

        Spark's reader handles files directly under the three partition levels. It would skip or reject hidden
        names, glob characters and extra directory levels, so tasks read those files with Arrow. Arrow is also
        used when the selection exceeds ``MAX_PATHS_PER_READ`` files.
        """
        spark = self.dataset.spark
        root = self._remote.base.uri
        entries = (
            self.index() if entries is None else entries.where("status = 'ok'")
        ).select("dir", *TILE_KEYS)
        file_name = F.regexp_extract("dir", r"/([A-Za-z0-9][\w.=-]*)$", 1)
        is_standard_path = F.col("dir") == F.concat_ws(
            "/", F.lit(""), partition_path(TILE_KEYS), file_name
        )
        path_rows = (
            entries.select("dir", is_standard_path)
            .limit(MAX_PATHS_PER_READ + 1)
            .collect()
        )
        if len(path_rows) > MAX_PATHS_PER_READ:
            return self._read_in_tasks(entries.distinct())
        spark_readable = dict(path_rows)
        df = scan(
            spark,
            self._schema,
            *sorted(root + path for path in spark_readable if spark_readable[path]),
            base_path=root,
        )
        return (
            df
            if all(spark_readable.values())
            else df.union(
                self._read_in_tasks(entries.where(~is_standard_path).distinct())
            )
        )

    def read_partitions(self, partitions: DataFrame) -> DataFrame:
        """Read the rows whose partition keys appear in ``partitions``. Missing partitions return no rows."""
        return self.read(self.index().join(partitions, self.keys, "left_semi"))

    def _read_in_tasks(self, entries: DataFrame) -> DataFrame:
        return RowGroupScan(
            build_zone_maps(entries, self._remote),
            self._remote,
            self._schema,
            TILE_KEYS,
        ).read()


def with_partition_keys(schema: str) -> StructType:
    """Return the schema of a tile tree: the data columns followed by the partition columns."""
    data_fields = (
        field for field in StructType.fromDDL(schema) if field.name not in TILE_KEYS
    )
    return StructType(
        [*data_fields, *(StructField(key, ShortType()) for key in TILE_KEYS)]
    )


def with_tile_extent(entries: DataFrame) -> DataFrame:
    """Add the time range and bounding box of each entry's tile-year."""
    start, end = (
        F.expr(f"try_make_timestamp(year + {year_offset}, 1, 1, 0, 0, 0, 'UTC')")
        for year_offset in (0, 1)
    )
    return entries.withColumns(
        {"start_time": start, "end_time": end, **TILE_BOX.named()}
    )


def _parse_partition_key(key: str) -> Column:
    return extract_partition_value("dir", key).try_cast("smallint")
