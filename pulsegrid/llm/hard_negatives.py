"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores nearly as high as the anchor's positives.

Vectors are quantised so that scores are integers and results are exact. Candidate rows and anchors are partitioned
into blocks of bounded size, and each *tile* (an anchor block paired with a row block) is searched with the threshold
algorithm. Each tile returns only its top-k rows per anchor, which Spark then merges. Only label counts are broadcast,
and only if small enough. Skewed labels and heavily duplicated vectors are distributed across blocks like any others.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pulsegrid.llm.arrays import counts_to_group_ids, concat_ranges
from pulsegrid.llm.threshold_search import ANY_SCORE, ScoreWindow, SortedLists
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.staging import (
    materialize_as_parquet,
    materialize_as_parquet_with_metrics,
    target_parallelism,
    with_column_evaluated_once,
)

# If the squared norms of two vectors are below this limit, their inner product cannot overflow a long.
MAX_SQUARED_LENGTH = 2**62

_TILE_KEYS = ["pool", "row_block", "anchor_block"]
_HIT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")

# An anchor's score windows, keyed by (positive ID, positive score).
ScoreWindows = dict[tuple[int, int], ScoreWindow]


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Each anchor gets up to ``positives`` positives. Each positive gets up to ``negatives`` negatives that score
    between ``least_percent`` and ``most_percent`` of its score.

    A component x is quantised to ``floor(scale * x)``. Each task holds about ``block_components`` vector components
    for rows and as many for anchors, which bounds its memory usage without affecting the result.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    block_components: int = 2**20

    def window(self, positive_score: int) -> ScoreWindow:
        return (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. Other columns may have any name and are used
    only by ``is_anchor``. An anchor's positives are the other rows with the same label and the highest inner
    product. Ties are broken by ascending ID. Anchor-positive pairs with no negative in their score window are
    omitted, and empty input produces empty output.

    A row is dropped if its ID, label, vector or any component is null, if a component is not finite, or if its
    scores could overflow a long. Shorter vectors are zero-padded. Rows are deduplicated by ID, keeping the first
    when ordered by label and then by vector.
    """
    rows, metrics = materialize_as_parquet_with_metrics(
        _quantize_embeddings(embeddings, is_anchor, config.scale),
        n_rows=F.count("*"),
        n_anchors=F.count_if("is_anchor"),
        width=F.max(F.size("vector")),
    )
    block_rows = max(1, config.block_components // (metrics["width"] or 1))
    n_tiles = math.ceil(metrics["n_rows"] / block_rows) * math.ceil(
        metrics["n_anchors"] / block_rows
    )
    tiling = _Tiling(
        block_rows,
        max(target_parallelism(rows), min(n_tiles, _get_shuffle_partitions(rows))),
    )

    def get_negative_windows(anchor: dict) -> ScoreWindows:
        windows = {
            (hit["vec_id"], hit["score"]): config.window(hit["score"])
            for hit in anchor["positives"]
        }
        return {
            positive: (low, high)
            for positive, (low, high) in windows.items()
            if low <= high
        }

    positives = _find_positives(rows, tiling, config.positives).groupBy(
        F.col("anchor_id").alias("vec_id")
    )
    positives = positives.agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives")
    )
    anchors = materialize_as_parquet(rows.where("is_anchor").join(positives, "vec_id"))
    global_pool = {
        "pool": F.lit(0),
        "n_rows": F.lit(metrics["n_rows"]),
        "n_anchors": F.lit(metrics["n_anchors"]),
    }
    pooled = rows.withColumns(global_pool), anchors.withColumns(global_pool)
    return tiling.best(
        *pooled, "label", get_negative_windows, config.negatives
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantise valid rows and deduplicate by ID. The squared norm check also drops null and NaN components' rows."""
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    rows = with_column_evaluated_once(
        rows, "scaled", F.transform("embedding", lambda x: x.cast("double") * scale)
    )
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL").where(
        squared_norm < float(MAX_SQUARED_LENGTH)
    )
    row = F.struct(
        "label",
        F.transform("scaled", lambda x: F.floor(x)).alias("vector"),
        "is_anchor",
    )
    return rows.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _find_positives(rows: DataFrame, tiling: _Tiling, top_k: int) -> DataFrame:
    """Find each anchor's ``top_k`` positives. Using one pool per label restricts the search to same-label rows."""
    label_counts = rows.groupBy("label").agg(
        F.count("*").alias("n_rows"), F.count_if("is_anchor").alias("n_anchors")
    )
    pooled = SkewAwareLookup.of(
        label_counts.where("n_anchors > 0"), "label", "n_rows"
    ).join(rows, F.col("vec_id"))
    pooled = pooled.withColumn("pool", F.col("label"))
    return tiling.best(
        pooled,
        pooled.where("is_anchor"),
        "vec_id",
        lambda _: {(0, 0): ANY_SCORE},
        top_k,
    )


@dataclass(frozen=True)
class _Tiling:
    block_rows: int
    partitions: int

    def best(
        self,
        rows: DataFrame,
        anchors: DataFrame,
        exclusion_key: str,
        get_windows: Callable[[dict], ScoreWindows],
        top_k: int,
    ) -> DataFrame:
        """Return the ``top_k`` highest-scoring rows from each anchor's pool for each of its score windows.

        Rows that match the anchor on the ``exclusion_key`` column are skipped. Both DataFrames must have a ``pool``
        column, along with that pool's ``n_rows`` and ``n_anchors``.
        """

        def search(tile_rows: pa.Table, tile_anchors: pa.Table) -> pa.Table:
            return _search_tile(
                tile_rows.sort_by("vec_id"),
                tile_anchors,
                exclusion_key,
                get_windows,
                top_k,
            )

        tiles = self._dealt(rows, "row", "anchor").cogroup(
            self._dealt(anchors, "anchor", "row")
        )
        hits = tiles.applyInArrow(
            search, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= top_k
        )

    def _dealt(self, df: DataFrame, this_side: str, other_side: str) -> GroupedData:
        """Hash each row into a block, replicate it for every block on the other side, and group by tile."""
        n_blocks, n_other_blocks = (
            F.greatest(F.ceil(F.col(f"n_{side}s") / self.block_rows), F.lit(1))
            for side in (this_side, other_side)
        )
        blocks = df.withColumn(
            f"{this_side}_block",
            F.pmod(F.xxhash64("vec_id", F.lit(this_side)), n_blocks),
        )
        tiles = blocks.withColumn(
            f"{other_side}_block", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
        tiles = tiles.drop("is_anchor", "n_rows", "n_anchors")
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return (
            tiles.toDF(*tiles.columns)
            .repartition(self.partitions, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )


def _search_tile(
    rows: pa.Table,
    anchors: pa.Table,
    exclusion_key: str,
    get_windows: Callable[[dict], ScoreWindows],
    top_k: int,
) -> pa.Table:
    hits = []
    if len(rows) and len(anchors):
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(side["vector"])).as_py()
                for side in (rows, anchors)
            ),
        )
        queries = _to_matrix(anchors["vector"], width)
        index = SortedLists(
            _to_matrix(rows["vector"], width), reach=int(np.abs(queries).max())
        )
        ids = rows["vec_id"].to_numpy()
        exclusion_values = rows[exclusion_key].to_numpy()
        for anchor, query in zip(anchors.drop_columns("vector").to_pylist(), queries):
            if windows := get_windows(anchor):
                result = index.search(
                    query,
                    exclusion_values != anchor[exclusion_key],
                    list(windows.values()),
                    top_k,
                )
                for positive, top_rows, scores in zip(
                    windows, result.rows, result.scores
                ):
                    hits += [
                        (anchor["vec_id"], *positive, *hit)
                        for hit in zip(ids[top_rows].tolist(), scores.tolist())
                    ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, len(_HIT_COLUMNS)).T), _HIT_COLUMNS
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[counts_to_group_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
