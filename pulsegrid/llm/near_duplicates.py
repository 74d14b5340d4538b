"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one node, so each exact duplicate costs only one row.
2. Nodes that match on a band share a bucket. Buckets are split into bounded-size tiles, within which a task compares
   odd sketches. Only pairs that pass the sketch filter are emitted as rows.
3. Candidate pairs are verified against their full shingle sets.

Connecting n near-duplicates takes O(n) edges rather than O(n^2), so the search runs in two passes. The first
generates at most two candidates per node, which connects almost every component. The second compares nodes that are
still in different components, so no required edge is missed. Templated pages create hot buckets without being
near-duplicates; most are pruned before the second pass by counting the shingles unique to each page.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.arrays import (
    bounded_slices,
    isin_sorted,
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    run_bounds,
)
from pulsegrid.llm.components import connected_components
from pulsegrid.llm.odd_sketch import (
    OddSketcher,
    least_difference,
    parity_sketch,
    shingle_sets,
    sketch_distance,
)
from pulsegrid.llm.text import byte_view, map_chunks, make_text_udf
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.operators.sparse_join import sparse_join
from pulsegrid.staging import (
    materialize,
    materialize_as_parquet,
    materialize_as_parquet_with_metrics,
)

_PAIRS_PER_BATCH = 2**14
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
)
_SKETCH_SCHEMA = "n_shingles long, buckets array<long>, sketch binary, parity binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity of at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 75
    sketcher: OddSketcher = OddSketcher()
    tile_nodes: int = 256

    def admits(self, total: np.ndarray, difference: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        return (total > difference) & (
            100 * (total - difference) >= self.percent * (total + difference)
        )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null texts and texts
    without words never match. Rows that share an id are treated as one document with several texts. Rows with a null
    id never match, have no component and are kept. Texts are never truncated, and other columns are ignored
    regardless of their names.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = materialize_as_parquet(
        map_chunks(
            docs, lambda chunk: _compute_signatures(chunk, config), _SIGNATURE_SCHEMA
        )
    )
    fingerprints = signatures.groupBy("fingerprint").agg(
        F.min(F.when(F.col("n_shingles") > 0, F.col("doc_id"))).alias("node"),
        F.count("*").alias("n_copies"),
    )
    node_lookup = SkewAwareLookup.of(
        fingerprints, "fingerprint", "n_copies", may_broadcast=False
    )
    members = materialize_as_parquet(
        node_lookup.join(signatures.drop("buckets"), F.col("doc_id"))
    )
    representatives = node_lookup.table.select(
        F.col("node").alias("doc_id"), "fingerprint"
    ).dropna()
    nodes = signatures.join(
        representatives, ["doc_id", "fingerprint"], "left_semi"
    ).withColumnRenamed("doc_id", "node")
    roots = _find_component_roots(docs, nodes, _links_by_shared_id(members), config)

    groups = (
        node_lookup.table.groupBy("node")
        .agg(F.sum("n_copies").alias("n_copies"))
        .join(roots, "node", "left")
    )
    groups = SkewAwareLookup.of(groups, "node", "n_copies", may_broadcast=False).select(
        "root"
    )
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("root", "node", "doc_id")
    )
    return groups.join(members, F.col("doc_id")).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` unchanged, deduplicated by non-null id and text."""
    keep_flags = near_duplicate_groups(docs, config).where(F.col("doc_id").isNotNull())
    keep_flags = keep_flags.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids, metrics = materialize_as_parquet_with_metrics(
        keep_flags.where("NOT kept OR n_rows > 1"), repeated=F.count_if("kept")
    )
    deduplicated = sparse_join(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    if metrics["repeated"]:
        repeated_docs = sparse_join(
            docs, duplicate_ids.where("kept").select("doc_id"), ["doc_id"], "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)


def _compute_signatures(chunk: pa.RecordBatch, config: SimilarityConfig) -> dict:
    sketcher = config.sketcher.for_bands
    sets = shingle_sets(chunk["text"], config.shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": [len(shingles) for shingles in sets],
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "buckets": _lsh_buckets(sketcher.minhashes(sets), sketcher),
    }


def _with_sketches(chunk: pa.RecordBatch, config: SimilarityConfig) -> dict:
    sketcher = config.sketcher
    sets = shingle_sets(chunk["text"], config.shingle_words)
    minhashes = sketcher.minhashes(sets)
    return dict(zip(chunk.column_names, chunk.columns)) | {
        "n_shingles": [len(shingles) for shingles in sets],
        "buckets": _lsh_buckets(minhashes, sketcher),
        "sketch": [sketch.tobytes() for sketch in sketcher.sketches(minhashes)],
        "parity": [parity_sketch(shingles) for shingles in sets],
    }


def _lsh_buckets(minhashes: np.ndarray, sketcher: OddSketcher) -> pa.ListArray:
    return to_list_array(
        sketcher.band_keys(minhashes).ravel(), np.full(len(minhashes), sketcher.bands)
    )


def _links_by_shared_id(members: DataFrame) -> DataFrame:
    doc_nodes = (
        members.dropna(subset=["doc_id", "node"])
        .groupBy("doc_id")
        .agg(F.collect_set("node").alias("nodes"))
    )
    return doc_nodes.where(F.size("nodes") > 1).select(
        F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, known_edges: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``root`` of each ``node`` that is not the smallest in its component."""
    memberships = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("n_nodes"))
        .where("n_nodes > 1")
    )
    memberships = SkewAwareLookup.of(
        shared_buckets, "bucket", "n_nodes", may_broadcast=False
    ).join(memberships, F.col("node"))
    memberships = memberships.groupBy("node").agg(
        F.collect_set(F.struct("band", "bucket", "n_nodes")).alias("seats")
    )
    memberships = materialize(memberships)
    texts = sparse_join(
        docs.withColumnRenamed("doc_id", "node"),
        memberships.select("node"),
        ["node"],
        "left_semi",
    )
    texts_with_buckets = texts.distinct().join(memberships, "node")
    schema = f"{texts_with_buckets.schema.toDDL()}, {_SKETCH_SCHEMA}"
    candidates = materialize_as_parquet(
        map_chunks(
            texts_with_buckets, lambda chunk: _with_sketches(chunk, config), schema
        )
    )
    texts = candidates.select("node", "text")

    initial_edges = _verify_pairs(
        _best_candidate_pairs(candidates, config), texts, config
    )
    roots = connected_components(initial_edges.union(known_edges))
    clustered = (
        candidates.drop("text")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    clustered = materialize_as_parquet(clustered)
    mixed_buckets = _multi_group_buckets(clustered)
    hot_buckets = mixed_buckets.where(F.col("n_strays") > config.tile_nodes)
    if not hot_buckets.table.isEmpty():
        clustered = materialize_as_parquet(
            _prune_hot_buckets(clustered, candidates, hot_buckets, config)
        )
        mixed_buckets = _multi_group_buckets(clustered)
    remaining_edges = _verify_pairs(
        _remaining_candidate_pairs(clustered, mixed_buckets, config), texts, config
    )
    return connected_components(remaining_edges.union(roots))


def _best_candidate_pairs(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each node with its nearest tile neighbor and the lowest-id neighbor estimated to meet the threshold."""
    match_distance = config.sketcher.expected_distance(config.percent / 100)

    def select_neighbors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, a, b, distance in _iter_close_pairs(batches, config):
            node, (starts, _) = members["node"], run_bounds(a)
            nearest_idx = np.lexsort((node[b], distance, a))[starts]
            min_node_idx = np.lexsort((node[b], distance > match_distance, a))[starts]
            min_node = pa.array(
                node[b[min_node_idx]], mask=distance[min_node_idx] > match_distance
            )
            columns = [
                node[a[starts]],
                node[b[nearest_idx]],
                distance[nearest_idx],
                min_node,
            ]
            yield pa.record_batch(columns, ["node", "nearest", "distance", "least"])

    memberships = candidates.select(
        "node", "sketch", F.inline("seats"), F.col("node").alias("root")
    )
    join_sides = {"asks": F.lit(True), "answers": F.lit(True)}
    tiles = _tiles(
        memberships.withColumn("tile", _slice("n_nodes", config)).withColumns(
            join_sides
        )
    )
    best = tiles.mapInArrow(
        select_neighbors, "node long, nearest long, distance int, least long"
    ).groupBy("node")
    best = best.agg(
        F.array(
            F.min(F.struct("distance", "nearest"))["nearest"], F.min("least")
        ).alias("partners")
    )
    return best.select(
        F.col("node").alias("a"), F.explode(F.array_compact("partners")).alias("b")
    )


def _multi_group_buckets(clustered: DataFrame) -> SkewAwareLookup:
    """Return buckets spanning multiple components, with their size, largest component and minimum shingle count."""
    memberships = clustered.select(
        "root", "n_shingles", F.explode("seats.bucket").alias("bucket")
    )
    min_shingles = F.min("n_shingles").alias("n_shingles")
    largest = F.max(F.struct("n", "root"))
    component_stats = memberships.groupBy("bucket", "root").agg(
        F.count("*").alias("n"), min_shingles
    )
    sizes = F.sum("n").alias("n_seats"), (F.sum("n") - largest["n"]).alias("n_strays")
    bucket_stats = component_stats.groupBy("bucket").agg(
        *sizes, largest["root"].alias("majority"), min_shingles.alias("fewest")
    )
    return SkewAwareLookup.of(
        bucket_stats.where("n_strays > 0"), "bucket", "n_seats", may_broadcast=False
    )


def _prune_hot_buckets(
    clustered: DataFrame,
    candidates: DataFrame,
    hot_buckets: SkewAwareLookup,
    config: SimilarityConfig,
) -> DataFrame:
    """Remove shingle sets from hot buckets in which they cannot have a match.

    A shingle unique to one set across all hot buckets cannot be in any intersection there. A set is pruned if its
    remaining shingles are too few to meet the threshold, even against the smallest set in its hot buckets.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> dict:
        sets = shingle_sets(chunk["text"], config.shingle_words)
        return {
            "set": chunk["set"].take(counts_to_group_ids(list(map(len, sets)))),
            "shingle": np.concatenate(sets).view(np.int64),
        }

    memberships = hot_buckets.join(
        clustered.select("node", F.explode("seats.bucket").alias("bucket")),
        F.col("node"),
    )
    members = memberships.groupBy("node").agg(
        F.min("fewest").alias("fewest"), F.collect_set("bucket").alias("crowds")
    )
    members = materialize(members)
    set_id = F.xxhash64("node", "n_shingles", "parity", "sketch").alias("set")
    texts = sparse_join(
        candidates, members.select("node"), ["node"], "left_semi"
    ).select(set_id, "text")
    by_shingle = map_chunks(texts, explode_shingles, "set long, shingle long").groupBy(
        "shingle"
    )
    unique_counts = (
        by_shingle.agg(F.count("*").alias("n"), F.min("set").alias("set"))
        .where("n = 1")
        .groupBy("set")
        .count()
    )

    size = F.col("n_shingles")
    percent = config.percent
    is_prunable = (100 + percent) * (size - F.col("count")) < percent * (
        size + F.col("fewest")
    )
    other_memberships = F.filter(
        "seats", lambda membership: ~F.array_contains("crowds", membership["bucket"])
    )
    joined = (
        clustered.select("*", set_id)
        .join(members, "node", "left")
        .join(unique_counts, "set", "left")
    )
    return joined.withColumn(
        "seats", F.when(is_prunable, other_memberships).otherwise(F.col("seats"))
    ).select(*clustered.columns)


def _remaining_candidate_pairs(
    clustered: DataFrame, mixed_buckets: SkewAwareLookup, config: SimilarityConfig
) -> DataFrame:
    """Return all cross-component pairs that share a bucket and pass the sketch filter.

    Nodes in a bucket's largest component need not be compared with each other, so only nodes outside it are on the
    probe side. Each tile pairs one slice of those nodes with one slice of the whole bucket.

    A node just below the threshold for a large component is within the sketch error margin of most of its members,
    so pairs must also pass the guaranteed bound given by the parity sketches of their full sets.
    """

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, a, b, _ in _iter_close_pairs(batches, config):
            is_first_shared_band = (
                members["buckets"][a] == members["buckets"][b]
            ).argmax(axis=1) == members["band"][a]
            a = a[is_first_shared_band]
            b = b[is_first_shared_band]
            min_difference = np.fromiter(
                map(least_difference, members["parity"][a], members["parity"][b]),
                np.int64,
            )
            may_match = config.admits(
                members["n_shingles"][a] + members["n_shingles"][b], min_difference
            )
            yield pa.record_batch(
                {"a": members["node"][a[may_match]], "b": members["node"][b[may_match]]}
            )

    memberships = mixed_buckets.join(
        clustered.select("*", F.inline("seats")).drop("seats"), F.col("node")
    )
    tile_row = F.when(F.col("root") != F.col("majority"), _slice("n_strays", config))
    tile_column = _slice("n_seats", config)
    column_tiles = F.transform(
        _slice_indices("n_strays", config), lambda row: F.array(row, tile_column)
    )
    row_tiles = F.transform(
        _slice_indices("n_seats", config), lambda column: F.array(tile_row, column)
    )
    replicated = memberships.withColumn(
        "tile",
        F.explode(
            F.when(tile_row.isNull(), column_tiles).otherwise(
                F.array_union(column_tiles, row_tiles)
            )
        ),
    )
    join_sides = {
        "asks": F.col("tile")[0].eqNullSafe(tile_row),
        "answers": F.col("tile")[1] == tile_column,
    }
    tiles = _tiles(
        replicated.withColumns(join_sides), "band", "buckets", "n_shingles", "parity"
    )
    return tiles.mapInArrow(generate_pairs, "a long, b long")


def _slice(count: str, config: SimilarityConfig) -> Column:
    return F.pmod(
        F.xxhash64("node", "bucket"), F.ceil(F.col(count) / config.tile_nodes)
    )


def _slice_indices(count: str, config: SimilarityConfig) -> Column:
    return F.sequence(F.lit(0), F.ceil(F.col(count) / config.tile_nodes) - 1)


def _tiles(seats: DataFrame, *fields: str) -> DataFrame:
    member = F.struct("node", "root", "sketch", "asks", "answers", *fields)
    return (
        seats.groupBy("bucket", "tile")
        .agg(F.collect_list(member).alias("seats"))
        .select("seats")
    )


def _iter_close_pairs(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """Compare each tile's probe side (``asks``) with its build side (``answers``), skipping same-component pairs.

    Yields the batch's member fields, two index arrays for the pairs with close sketches, and their distances.
    """
    max_distance = config.sketcher.distance_limit(config.percent / 100)
    for batch in batches:
        members = _tile_members_to_numpy(batch["seats"].flatten())
        tile_ids = counts_to_group_ids(batch["seats"].value_lengths().to_numpy())
        probe_idx = np.flatnonzero(members["asks"])
        build_idx = np.flatnonzero(members["answers"])
        build_counts = np.bincount(tile_ids[build_idx], minlength=len(batch))
        starts = counts_to_offsets(build_counts)[tile_ids[probe_idx]]
        counts = build_counts[tile_ids[probe_idx]]
        for chunk in bounded_slices(counts, _PAIRS_PER_BATCH):
            a = np.repeat(probe_idx[chunk], counts[chunk])
            b = build_idx[concat_ranges(starts[chunk], counts[chunk])]
            is_cross_component = members["root"][a] != members["root"][b]
            a = a[is_cross_component]
            b = b[is_cross_component]
            distance = sketch_distance(members["sketch"][a], members["sketch"][b])
            if (is_close := distance <= max_distance).any():
                yield members, a[is_close], b[is_close], distance[is_close]


def _tile_members_to_numpy(seats: pa.StructArray) -> dict[str, np.ndarray]:
    """Convert each field to a NumPy array with one row per tile member. Sketches and band keys are fixed-length."""

    def as_numpy(name: str, values: pa.Array) -> np.ndarray:
        if name not in ("sketch", "buckets"):
            return values.to_numpy(zero_copy_only=False)
        flat = (
            values.flatten().to_numpy()
            if pa.types.is_list(values.type)
            else byte_view(values)[0]
        )
        return flat.reshape(len(values), -1)

    return {
        field.name: as_numpy(field.name, values)
        for field, values in zip(seats.type, seats.flatten())
    }


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""

    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = zip(
            shingle_sets(left, config.shingle_words),
            shingle_sets(right, config.shingle_words),
        )
        intersection, total = np.array(
            [(isin_sorted(a, b).sum(), len(a) + len(b)) for a, b in sets]
        ).T
        return pa.array(config.admits(total, total - 2 * intersection))

    pairs = materialize_as_parquet(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    degrees = (
        pairs.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("n_pairs"))
    )
    text_lookup = SkewAwareLookup.of(
        texts.join(degrees, "node"), "node", "n_pairs", may_broadcast=False
    )
    pairs = text_lookup.select(F.col("text").alias("text_a")).join(
        pairs, F.col("b"), on="a"
    )
    pairs = text_lookup.select(F.col("text").alias("text_b")).join(
        pairs, F.col("a"), on="b"
    )
    return pairs.where(
        make_text_udf(are_similar, "boolean")("text_a", "text_b")
    ).select("a", "b")
