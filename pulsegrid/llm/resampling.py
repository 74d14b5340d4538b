"""Select the documents most similar to a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed features. A document's weight is the mean target-to-raw log-likelihood
ratio of its features, and the documents with the highest weight plus Gumbel noise are sampled. Logarithms are stored
as integer thousandths, so sums are exact in any order. The texts are read three times and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.arrays import to_struct_array
from pulsegrid.llm.head_vocabulary import (
    Features,
    HeadVocabulary,
    split_words,
    iter_chunk_words,
)
from pulsegrid.llm.sharing import share
from pulsegrid.llm.text import make_text_udf
from pulsegrid.llm.totals import with_prefix_sums
from pulsegrid.operators.sparse_join import sparse_join
from pulsegrid.staging import materialize_as_parquet

UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """The broadcast head vocabulary and the per-bucket feature counts of the raw and target corpora."""

    vocabulary: Broadcast
    raw_totals: np.ndarray
    target_totals: np.ndarray

    @property
    def gains(self) -> np.ndarray:
        """The target-to-raw log probability ratio of each bucket, with add-one smoothing."""
        raw = self.raw_totals + 1.0
        target = self.target_totals + 1.0
        return np.floor(
            UNITS_PER_NAT * np.log(target * raw.sum() / (raw * target.sum()))
        ).astype(np.int64)


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounding the sample size down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024


def fit_importance(
    raw: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Count all features in the ``text`` column of both tables, including duplicates. Null or empty texts have none."""
    vocabulary = share(raw.sparkSession, HeadVocabulary.learn(raw, features))
    return ImportanceModel(
        vocabulary,
        *(_count_features_by_bucket(df, vocabulary, features) for df in (raw, target)),
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each row of ``docs``.

    The weight is the mean log ratio over all features of the untruncated text, rounded down, or 0 if there are none.
    """
    vocabulary = model.vocabulary
    log_ratios = model.gains

    def compute_weights(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        text_indices, buckets = vocabulary.value.buckets(words)
        counts = np.bincount(text_indices, minlength=len(texts))
        sums = np.bincount(text_indices, log_ratios[buckets], len(texts)).astype(
            np.int64
        )
        return to_struct_array(
            n_words=words.counts,
            n_features=counts,
            weight=sums // np.maximum(counts, 1),
        )

    weight_struct = make_text_udf(
        compute_weights, "n_words long, n_features long, weight long"
    )("text")
    return docs.select("doc_id", weight_struct.alias("weighed")).select(
        "doc_id", "weighed.*"
    )


def sample_documents(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the rows of ``compute_importance_weights`` with a ``score`` and, for sampled rows, a 1-based ``rank``.

    The noise is derived from the seed and the id, so reruns are deterministic. Ties are broken by ascending id. A null
    id is hashed as an empty string and sorts last in a tie. Duplicate rows are ranked individually, so the sample size
    is exact. Other columns of ``docs`` are ignored regardless of name, and empty input returns an empty result.
    """
    score = F.col("weight") + _gumbel_noise(config.seed)
    weights = compute_importance_weights(docs, model).withColumns(
        {"score": score, "row": F.monotonically_increasing_id()}
    )
    scored = materialize_as_parquet(weights)
    is_eligible = F.col("n_words") >= config.min_words
    sample_size, min_score = _compute_score_cutoff(
        scored.where(is_eligible), config.percent
    )

    is_candidate = is_eligible & (F.col("score") >= min_score)
    sort_keys = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "row"]
    ranked = with_prefix_sums(scored.where(is_candidate), sort_keys, rank=F.lit(1))
    ranked = ranked.withColumn(
        "rank", F.when(F.col("rank") < sample_size, F.col("rank") + 1)
    )
    return ranked.unionByName(
        scored.where(~is_candidate), allowMissingColumns=True
    ).drop("row")


def resample(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` whose id was sampled, with all columns. Rows with a null id are dropped."""
    sampled_ids = (
        sample_documents(docs, model, config).where("rank IS NOT NULL").select("doc_id")
    )
    return sparse_join(docs, sampled_ids, ["doc_id"], "left_semi").select(docs["*"])


def _count_features_by_bucket(
    docs: DataFrame, vocabulary: Broadcast, features: Features
) -> np.ndarray:
    """Count features per bucket, pre-aggregating in each task so only one row per task and bucket is shuffled."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for words in iter_chunk_words(batches):
            totals += np.bincount(
                vocabulary.value.buckets(words)[1], minlength=features.buckets
            )
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}
        )

    counts = (
        docs.select("text")
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(features.buckets, np.int64)
    totals[counts[0].to_numpy()] = counts[1].to_numpy()
    return totals


def _gumbel_noise(seed: int) -> Column:
    key = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    uniform = (
        F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5
    ) / 2**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def _compute_score_cutoff(eligible_docs: DataFrame, percent: int) -> tuple[int, int]:
    """Return the sample size and the lowest sampled score, so only rows at or above that cutoff need sorting.

    Scores are logarithms of 64-bit counts in thousandths, so there are fewer than 200,000 distinct values to collect.
    """
    histogram = (
        eligible_docs.groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    cumulative_counts = histogram["count"].to_numpy().cumsum()
    if not len(cumulative_counts):
        return 0, 0
    sample_size = percent * int(cumulative_counts[-1]) // 100
    return (
        sample_size,
        histogram["score"][np.searchsorted(cumulative_counts, sample_size)].as_py(),
    )
