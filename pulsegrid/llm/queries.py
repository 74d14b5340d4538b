"""Predefined ``(spark, data_dir)`` queries that run each operator on a full table with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.decontamination import (
    ItemIndex,
    find_leaks,
    index_items,
    split_answers,
)
from pulsegrid.llm.extraction import extract_main_text, train_labeller
from pulsegrid.llm.head_vocabulary import Features
from pulsegrid.llm.mixing import MixPlan, cyclic_weights, document_sizes, plan_mix
from pulsegrid.llm.near_duplicates import near_duplicate_groups
from pulsegrid.llm.pseudonyms import pseudonymize
from pulsegrid.llm.quality import evaluate_quality_by_host
from pulsegrid.llm.repeats import remove_repeats
from pulsegrid.llm.resampling import sample_documents, fit_importance
from pulsegrid.llm.token_store import write_tokens
from pulsegrid.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from pulsegrid.llm.warc_reader import read_warc, summarize_captures
from pulsegrid.llm.warc_writer import write_warc
from pulsegrid.session import new_scratch_path
from pulsegrid.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Spark redacts configs with "secret" in their name from its logs. The default key is public and offers no protection.
PSEUDONYM_KEY_SETTING = "spark.pulsegrid.pseudonymSecret"
DEMO_KEY = "public demonstration key"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of all sources."""
    doc_sizes = document_sizes(read_corpus_table(spark, data_dir, "documents"))
    allocations = plan_weighted_mix(doc_sizes).allocate(doc_sizes)
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_labeller(pages))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and identify the offending sentences."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_sentences",
        "offending",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, filter results and host failure rate."""
    evaluated = evaluate_quality_by_host(
        read_corpus_table(spark, data_dir, "documents")
    )
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *signal_cols, "base_failed", "kept", "host", "host_rate"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a token store and summarize the stored data."""
    return stored_token_digests(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report metrics for the item with the highest overlap."""
    leaks = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        build_benchmark_index(spark, data_dir),
    )
    leaks = leaks.select(
        "doc_id",
        F.size("leaks").cast("long").alias("n_items"),
        F.get("leaks", 0).alias("worst"),
    )
    return leaks.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "worst.*"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and summarize the stored captures."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    captures = summarize_captures(read_warc(spark, warc_dir))
    return captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    return pseudonymize(read_corpus_table(spark, data_dir, "documents"), key.encode())


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram importance weight against the benchmark, and rank the sampled 10%."""
    docs = read_corpus_table(spark, data_dir, "documents")
    target = read_corpus_table(spark, data_dir, "benchmark")
    ranked = sample_documents(docs, fit_importance(docs, target, Features(max_words=1)))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout set of documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def build_benchmark_index(spark: SparkSession, data_dir: str) -> ItemIndex:
    return index_items(split_answers(read_corpus_table(spark, data_dir, "benchmark")))


def plan_weighted_mix(doc_sizes: DataFrame) -> MixPlan:
    return plan_mix(
        doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def stored_token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to shared scratch space and read back each document's offset, token count and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = write_tokens(
        docs, new_scratch_path(docs.sparkSession, "tokens"), tokenizer_file
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
