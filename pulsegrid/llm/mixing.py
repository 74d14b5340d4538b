"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Each document gets one copy per full epoch in its source's target. The remainder is a fixed-size sample with
unequal probabilities: documents are ranked by the ratio of random odds to inclusion odds, and the lowest ranks are
selected. To avoid sorting a whole source, a histogram of ranks locates the bin containing the cutoff, and only that
bin is sorted. Both the histogram and the bin have about sqrt(n) rows for a source of n rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.text import word_count
from pulsegrid.llm.totals import with_prefix_sums
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.staging import materialize_as_parquet

_RANDOM_BITS = 52


def prefer_longer(size: Column) -> Column:
    """Return a log-scaled priority: a 1,000-word document is about 3x as likely to be sampled as a 10-word one."""
    return F.log1p(size)


@dataclass(frozen=True)
class ParetoSampling:
    """Settings for sampling the fractional epoch of a source.

    Inclusion probabilities are proportional to ``priority(size)``. The sample size is fixed in ``unit``: with
    ``"words"``, a source is within half a document of its target; with ``"documents"``, the document count is
    exact and the word count matches in expectation.
    """

    priority: Callable[[Column], Column] = prefer_longer
    unit: Literal["words", "documents"] = "words"
    seed: int = 0

    @property
    def measure(self) -> Column:
        return {"words": F.col("size"), "documents": F.lit(1)}[self.unit]

    @property
    def inclusion(self) -> Column:
        return F.least(F.col("scale") * self.priority(F.col("size")), F.lit(1.0))

    @property
    def rank(self) -> Column:
        """The odds ratio q, normalized as q / (1 + q): 0 at inclusion probability 1, and 1 at probability 0."""
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "size"), 64 - _RANDOM_BITS
        )
        uniform = (bits + 0.5) / float(2**_RANDOM_BITS)
        numerator = uniform * (1 - self.inclusion)
        return numerator / (numerator + (1 - uniform) * self.inclusion)


@dataclass(frozen=True)
class MixPlan:
    """The target size, number of full copies and cutoff rank for each source in a mix.

    The sample includes ``n_drawn`` of the ``n_tied`` rows at the cutoff rank. ``splits_ties`` is true if any source
    excludes some of its tied rows, which only happens with duplicate or null ids.
    """

    sources: SkewAwareLookup
    sampling: ParetoSampling
    splits_ties: bool

    def allocate(self, sizes: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``inclusion``, ``copies`` and ``taken`` (in words) to ``document_sizes``."""
        copies = F.when(
            F.col("size") > 0, F.col("whole_copies") + F.col("drawn").cast("int")
        ).otherwise(0)
        return self._with_drawn(sizes).select(
            *sizes.columns,
            "source_size",
            "target",
            self.sampling.inclusion.alias("inclusion"),
            copies.cast("int").alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` unchanged, repeated once per allocated copy."""
        allocated = self.allocate(
            docs.select(*_size_columns(), F.struct("*").alias("row"))
        )
        return allocated.select(F.inline(F.array_repeat("row", F.col("copies"))))

    def _with_drawn(self, sizes: DataFrame) -> DataFrame:
        """Flag sampled rows as ``drawn``, shuffling only the rows of partially sampled ties.

        Ties can be arbitrarily large, so their rows are numbered using range partitioning. Row numbers are
        consecutive within a source and therefore distinct modulo ``n_tied``.
        """
        rank = self.sampling.rank
        df = self.sources.join(sizes, F.col("doc_id"))
        df = df.withColumn(
            "drawn", F.coalesce(rank <= F.col("last_rank"), F.lit(False))
        )
        if not self.splits_ties:
            return df
        is_split_tie = F.coalesce(
            F.expr("n_drawn < n_tied AND size > 0") & (rank == F.col("last_rank")),
            F.lit(False),
        )
        tiebreakers = {
            "lot": F.xxhash64(F.struct(*sizes.columns).cast("string")),
            "seat": F.monotonically_increasing_id(),
        }
        tied = materialize_as_parquet(df.where(is_split_tie).withColumns(tiebreakers))
        tied = with_prefix_sums(tied, ["source", *tiebreakers], number=F.lit(1))
        return df.where(~is_split_tie).union(
            tied.select(*df.columns[:-1], F.expr("number % n_tied < n_drawn"))
        )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (in words) so that planning scans the texts only once.

    Texts are never truncated. Other columns are ignored regardless of their names.
    """
    return materialize_as_parquet(docs.select(*_size_columns()))


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = sizes.select("source").distinct()
    numbered = with_prefix_sums(
        sources, [F.col("source").asc_nulls_last()], number=F.lit(1)
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", weights[F.col("number") % len(cycle)].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 1,
    sampling: ParetoSampling = ParetoSampling(),
) -> MixPlan:
    """Allocate ``budget`` times the total word count across sources by ``weight``, and plan each source's sample.

    Targets are capped at ``max_copies`` times the source's word count, and the excess is redistributed by weight.
    Null is treated as its own source, and sources without a positive weight get nothing. Documents without words
    are never selected. Rows tied in rank, such as duplicates or equal-length rows with null ids, are sampled
    individually: a cutoff within a tie selects only as many as needed, chosen by content hash. The result is
    deterministic for a given seed, regardless of partitioning. Empty input produces an empty plan.
    """
    sources = sizes.groupBy("source").agg(
        F.count("*").alias("n_documents"),
        F.sum("size").alias("source_size"),
        _deterministic_sum(F.col("size") * sampling.priority(F.col("size"))).alias(
            "word_mass"
        ),
        _deterministic_sum(sampling.measure * sampling.priority(F.col("size"))).alias(
            "sample_mass"
        ),
    )
    weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sources.join(
        weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
    ).drop("weighted")
    targets = _allocate_targets(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))),
        budget,
        max_copies,
    )

    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    scale = F.coalesce(
        F.try_divide(
            F.col("target") - whole_copies * F.col("source_size"), "word_mass"
        ),
        F.lit(0.0),
    )
    quotas = targets.withColumns(
        {
            "whole_copies": whole_copies,
            "scale": scale,
            "quota": scale * F.col("sample_mass"),
        }
    )
    quotas = SkewAwareLookup.of(quotas, "source", "n_documents")
    cutoffs = _compute_sample_cutoffs(
        quotas.join(sizes.where("size > 0"), F.col("doc_id")), sampling
    )
    plan = quotas.table.join(
        cutoffs, F.col("source").eqNullSafe(F.col("sampled")), "left"
    ).drop("sampled")
    plan = SkewAwareLookup.of(plan, "source", "n_documents")
    return MixPlan(
        plan, sampling, splits_ties=not plan.table.where("n_drawn < n_tied").isEmpty()
    )


def _size_columns() -> list[Column]:
    return [F.col("doc_id"), F.col("source"), word_count("text").alias("size")]


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(28, 6)")).cast("double")


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate per-source targets by water-filling to a common level of words per unit of weight.

    Sources are ordered by the level at which they reach their cap. Each yields a candidate level, assuming earlier
    sources are capped and it shares the remaining budget with later ones. The final level is the largest candidate.
    """
    sources = materialize_as_parquet(
        sources.withColumn("cap", F.col("source_size") * max_copies)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    order = [F.col("cap") / F.col("weight"), F.col("source")]
    cumulative = with_prefix_sums(
        sources.where("weight > 0"), order, full=F.col("cap"), spent=F.col("weight")
    )
    candidate_level = F.try_divide(
        budget * (total_words or 0) - F.col("full"),
        (total_weight or 0.0) - F.col("spent"),
    )
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(F.col("cap").cast("double"), F.col("weight") * level)
    )


def _compute_sample_cutoffs(df: DataFrame, sampling: ParetoSampling) -> DataFrame:
    """Find the cutoff ``last_rank`` and number of tied rows that bring each ``sampled`` source closest to its quota."""
    rank_bin = F.floor(sampling.rank * F.ceil(F.sqrt("n_documents")))
    ranked = df.where(sampling.inclusion > 0).select(
        F.struct("source", rank_bin.alias("number")).alias("bin"),
        sampling.rank.alias("rank"),
        sampling.measure.alias("amount"),
        "quota",
    )
    bins = ranked.groupBy("bin", "quota").agg(
        F.sum("amount").alias("amount"),
        F.max("rank").alias("top"),
        F.count("*").alias("n_documents"),
    )
    bin_window = Window.partitionBy("bin.source").orderBy("bin.number")
    bins = bins.select(
        "bin",
        "n_documents",
        "amount",
        (F.col("quota") - F.sum("amount").over(bin_window) + F.col("amount")).alias(
            "room"
        ),
        F.lag("top").over(bin_window).alias("below"),
        F.lead("top").over(bin_window).isNull().alias("is_last"),
    )
    cutoff_bins = bins.where("room > 0 AND (room <= amount OR is_last)").select(
        "bin", "n_documents", "room", "below"
    )

    cutoff_bin_rows = SkewAwareLookup.of(cutoff_bins, "bin", "n_documents").join(
        ranked, F.col("rank")
    )
    ties = cutoff_bin_rows.groupBy("bin", "room", "below", "rank")
    ties = ties.agg(F.sum("amount").alias("amount"), F.count("*").alias("n_tied"))
    remaining_quota = (
        F.col("room")
        - F.sum("amount").over(Window.partitionBy("bin").orderBy("rank"))
        + F.col("amount")
    )
    ties = ties.withColumn(
        "n_drawn",
        F.least(
            F.floor(remaining_quota * F.col("n_tied") / F.col("amount") + 0.5), "n_tied"
        ),
    )
    cutoff = F.when(
        F.col("n_drawn") > 0,
        F.struct(F.col("rank").alias("last_rank"), "n_tied", "n_drawn"),
    )
    cutoff = cutoff.otherwise(
        F.expr("struct(below AS last_rank, 0L AS n_tied, 0L AS n_drawn)")
    )
    return (
        ties.groupBy("bin")
        .agg(F.max(cutoff).alias("last"))
        .selectExpr("bin.source AS sampled", "last.*")
    )
