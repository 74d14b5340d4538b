"""Document-level and host-level quality filters, using only built-in Spark functions.

The observed failure rate is noisy for hosts with few documents, so empirical Bayes shrinkage is applied: a beta prior
is fitted to the failure rates of all hosts, and each host is scored by its posterior mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.text import WORD_PATTERN
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.staging import materialize_as_parquet, with_column_evaluated_once

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Bounds on the prior's effective sample size, in documents, regardless of the variance between hosts.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the next three only affect its host's failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    @property
    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    @property
    def any_failed(self) -> Column:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over failure rates, parameterized by its mean and strength (alpha + beta)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit a beta-binomial model to ``host_failures`` out of ``host_documents`` by the method of moments.

        Uses Kleinman's estimator (1973) with equal weights, so that one very large host cannot dominate the prior.
        """
        failure_rate = F.col("host_failures") / F.col("host_documents")
        mean, variance, mean_inverse_size = host_stats.agg(
            F.avg(failure_rate),
            F.var_samp(failure_rate),
            F.avg(1 / F.col("host_documents")),
        ).first()
        min_strength, max_strength = PRIOR_STRENGTH_RANGE
        if not variance or mean_inverse_size == 1:
            return cls(mean or 0.0, max_strength)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        return cls(
            mean,
            (
                min(max(1 / correlation - 1, min_strength), max_strength)
                if correlation > 0
                else max_strength
            ),
        )

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def extract_domain(url_or_host: Column) -> Column:
    """Extract a URL's host, falling back to the input value, then lowercase it and strip any leading ``www.``."""
    host = F.regexp_extract(
        url_or_host, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.regexp_replace(
        F.lower(F.when(host != "", host).otherwise(url_or_host)), r"^www\.", ""
    )


def text_signals(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and these quality signals, computed over the full text (all 0 for null text):

    - ``n_words``: number of words
    - ``word_chars``: total code points in those words
    - ``n_symbols``: matches of ``SYMBOL_PATTERN``
    - ``n_lines``: lines containing at least one word
    - ``n_dup_lines``: how many of those lines duplicate an earlier one
    - ``n_repeat_words``: words covered by 5-grams that occur more than once
    """
    df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    df = with_column_evaluated_once(
        df, "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    df = df.select(
        "carried",
        F.size("words").alias("n_words"),
        F.length(F.concat_ws("", "words")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        _window_hashes(F.col("words")).alias("windows"),
    )
    df = with_column_evaluated_once(
        df, "ordered", _sort_windows_if_repeated(F.col("windows"))
    )
    df = with_column_evaluated_once(df, "repeats", _repeated_starts(F.col("ordered")))
    counts = {
        **{name: F.col(name) for name in ("n_words", "word_chars", "n_symbols")},
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
    }
    return df.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def evaluate_quality_by_host(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``text_signals``, host statistics and a ``kept`` flag for each input row.

    ``source_col`` names a column of URLs or host names. A document is kept unless it fails a base rule or its host's
    posterior failure rate exceeds the threshold. Null and empty texts fail the base rules. Documents with a null
    source skip the host check and have a null ``host_rate``. Duplicate rows are counted separately, and ids are passed
    through. Texts are evaluated in full regardless of length, and all other columns are ignored regardless of name.
    """
    signals = text_signals(
        docs, "doc_id", extract_domain(F.col(source_col)).alias("host")
    )
    failure_flags = {"base_failed": rules.base_failed, "any_failed": rules.any_failed}
    signals = materialize_as_parquet(signals).withColumns(failure_flags)
    host_stats = signals.groupBy("host").agg(
        F.count("*").alias("host_documents"),
        F.count_if("any_failed").alias("host_failures"),
    )
    host_lookup = SkewAwareLookup.of(host_stats, "host", "host_documents")
    has_host = F.col("host").isNotNull()
    prior = BetaPrior.fit(host_lookup.table.where(has_host))
    host_rate = F.when(
        has_host, prior.shrink(F.col("host_failures"), F.col("host_documents"))
    )
    host_rejected = has_host & (host_rate > rules.max_host_failure_rate)
    result_cols = {
        "host_rate": host_rate,
        "host_rejected": host_rejected,
        "kept": ~F.col("base_failed") & ~host_rejected,
    }
    return host_lookup.join(signals, F.col("doc_id")).withColumns(result_cols)


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        start_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + k] for k in range(1, REPEAT_WINDOW))
        ),
    )


def _sort_windows_if_repeated(windows: Column) -> Column:
    """Return sorted ``(hash, start)`` structs so that duplicate windows are adjacent.

    Most texts have no duplicate windows; for those, skip the sort and return null.
    """
    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(indexed_windows),
    )


def _repeated_starts(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (window["hash"] == F.get(sorted_windows, i - 1)["hash"]) | (
            window["hash"] == F.get(sorted_windows, i + 1)["hash"]
        )

    return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.coalesce(
        F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count),
        F.lit(0),
    )
