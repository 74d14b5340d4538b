"""Read an external dataset of 1-degree tiles, partitioned by ``tile=/year=/month=``, in place without an index.

Partition paths are derived from the query's envelope and date range, so executors access them directly. The root
directory and unrequested tiles and months are never listed, and the dataset is never modified.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsegrid.functions.grid import TILE_KEYS
from pulsegrid.operators.filters import Columns, resolve_columns
from pulsegrid.sources import schemas
from pulsegrid.sources.filesystem import Location, S3Access
from pulsegrid.sources.listing import list_folders
from pulsegrid.sources.remote import Remote
from pulsegrid.sources.row_groups import RowGroupScan, build_zone_maps
from pulsegrid.staging import materialize, spread

_PARTITION_SCHEMA = "tile string, year int, month int"
_PARTITION_PATH_PATTERN = r"^tile=([^/]+)/year=(-?[0-9]{1,9})/month=([0-9]{1,2})/"


class MonthlyTree:
    """Reader for monthly tile partitions. ``schema`` is the file schema; ``s3`` overrides the session's S3 settings."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        s3: S3Access | None = None,
        schema: str = schemas.SHOTS,
    ):
        self._root = Location.of(spark, root, s3)
        partition_schema = StructType.fromDDL(_PARTITION_SCHEMA)
        self.spark = spark
        self.keys = partition_schema.names
        data_fields = (
            field
            for field in StructType.fromDDL(schema)
            if field.name not in (*TILE_KEYS, *self.keys)
        )
        self.schema = StructType([*data_fields, *partition_schema])

    def files(self, blocks: DataFrame) -> DataFrame:
        """List the distinct files under the ``dir`` paths from ``time_blocks``, skipping missing directories.

        Each row has the file path (``dir``), ``size_bytes``, partition keys and matching block count (``n_areas``).
        """
        requested_df = materialize(
            spread(blocks.groupBy("tile", "dir").count(), "tile").where(
                self._has_tile()
            )
        )
        listing_df = list_folders(
            _drop_nested_blocks(requested_df).selectExpr("dir AS path"), self._root
        )
        ancestor_dir = F.explode(
            F.array(
                *(F.substring_index("object_name", "/", depth) for depth in (1, 2, 3))
            )
        )
        files_df = (
            listing_df.where(F.col("object_name").rlike(_PARTITION_PATH_PATTERN))
            .withColumn("dir", ancestor_dir)
            .join(requested_df, "dir")
        )
        files_df = files_df.groupBy(
            F.col("object_name").alias("dir"), "size_bytes"
        ).agg(F.sum("count").alias("n_areas"))
        partition_values = {
            key: F.regexp_extract("dir", _PARTITION_PATH_PATTERN, index)
            for index, key in enumerate(self.keys, 1)
        }
        return files_df.withColumns(
            {
                key: value.cast(self.schema[key].dataType)
                for key, value in partition_values.items()
            }
        )

    def select(self, blocks: DataFrame, columns: Columns = "all") -> RowGroupScan:
        """Plan a scan of ``columns`` and ``n_areas`` for the given blocks, counting rows from the Parquet footers."""
        read_schema = StructType(
            [self.schema[name] for name in resolve_columns(self.schema.names, columns)]
        )
        remote = Remote(self._root)
        row_groups_df = build_zone_maps(self.files(blocks), remote)
        return RowGroupScan(
            row_groups_df,
            remote,
            read_schema.add("n_areas", "long"),
            [*self.keys, "n_areas"],
        )

    def _has_tile(self) -> Column:
        """Check whether each tile directory exists. Most do not, so one request per tile avoids one per month."""
        root = self._root

        def exists(tiles: pa.Array) -> pa.Array:
            (fs, root_path), encoded = root.open(), tiles.dictionary_encode()
            infos = fs.get_file_info(
                [f"{root_path}/tile={tile}" for tile in encoded.dictionary.to_pylist()]
            )
            return pa.array(
                [info.type == pafs.FileType.Directory for info in infos], pa.bool_()
            ).take(encoded.indices)

        # Nondeterministic because it reads external state. This also prevents filter pushdown below the aggregation.
        return F.arrow_udf(exists, "boolean").asNondeterministic()("tile")


def _drop_nested_blocks(blocks: DataFrame) -> DataFrame:
    """Drop blocks nested in another block. Window size is bounded by the number of years and months per tile."""
    depth = F.size(F.split("dir", "/"))
    tile_window = Window.partitionBy("tile")
    year_window = Window.partitionBy("tile", F.substring_index("dir", "/", 2))
    min_depth = F.when(F.min(depth).over(tile_window) == 1, 1).otherwise(
        F.min(depth).over(year_window)
    )
    return blocks.withColumn("top", min_depth).where(depth == F.col("top"))
