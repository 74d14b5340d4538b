"""Extract the main text of web pages by classifying blocks with a recurrent model. Extraction needs no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.arrays import counts_to_group_ids, concat_ranges, run_bounds
from pulsegrid.llm.block_labeller import FEATURE_COLUMNS, BlockLabeller, PageFeatures
from pulsegrid.llm.html_blocks import extract_leaf_blocks
from pulsegrid.llm.html_examples import SyntheticLayoutGenerator, label_by_landmarks
from pulsegrid.llm.sharing import share
from pulsegrid.llm.text import make_text_udf
from pulsegrid.staging import spread

_FILLER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore. "
_FILLER_PAGE = "<article>" + "".join(f"<p>{_FILLER * count}" for count in range(1, 6))


@dataclass(frozen=True)
class LabellerTraining:
    """Training configuration for the block labeller.

    Up to ``max_pages`` pages of at most ``max_page_bytes`` are sampled by hash, then augmented with ``layouts``
    synthetic pages that reuse their text. Long pages are split into sequences of ``sequence_blocks`` blocks.
    These limits do not apply to extraction.
    """

    max_pages: int = 300
    max_page_bytes: int = 2**18
    layouts: int = 1200
    sequence_blocks: int = 256
    steps: int = 300
    seed: int = 0


def train_labeller(
    pages: DataFrame, config: LabellerTraining = LabellerTraining()
) -> BlockLabeller:
    """Train a block labeller on pages weakly labelled by their landmarks. One filler page is always included."""
    eligible = pages.select(F.col("html").alias("text")).where(
        F.octet_length("text") <= config.max_page_bytes
    )
    eligible = eligible.where(
        F.col("text").rlike(r"(?i)<(?:article|main)[\s>]")
    ).withColumn("key", F.xxhash64("text"))
    keys = [
        row.key
        for row in eligible.select("key")
        .distinct()
        .orderBy("key")
        .take(config.max_pages)
    ]
    filler = pages.sparkSession.range(1).select(
        F.lit(_FILLER_PAGE).alias("text"), F.col("id").alias("key")
    )
    sample = spread(
        eligible.where(F.col("key").isin(keys)).union(filler).distinct(), "key"
    )
    layouts_per_page = -(-config.layouts // (len(keys) + 1))

    def generate_labelled_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in chain.from_iterable(batch.to_pylist() for batch in batches):
            if original := label_by_landmarks(extract_leaf_blocks(page["text"])):
                generator = SyntheticLayoutGenerator(
                    [block.text for block in compress(*original)],
                    Random(page["key"] ^ config.seed),
                )
                blocks, labels = zip(
                    original, *(generator.example() for _ in range(layouts_per_page))
                )
                features = PageFeatures.of(blocks)
                example_ids = counts_to_group_ids(features.lengths)
                is_main = list(chain.from_iterable(labels))
                id_columns = {
                    "key": np.full(len(is_main), page["key"]),
                    "example": example_ids,
                    "place": np.arange(len(is_main)),
                }
                yield pa.record_batch(
                    {**id_columns, "main": is_main, **features.columns()}
                )

    schema = f"key long, example long, place long, main boolean, {FEATURE_COLUMNS}"
    blocks = sample.mapInArrow(generate_labelled_blocks, schema).toArrow()
    blocks = blocks.sort_by([("key", "ascending"), ("place", "ascending")])
    _, lengths = run_bounds(blocks["key"].to_numpy(), blocks["example"].to_numpy())
    _, lengths = run_bounds(
        counts_to_group_ids(lengths),
        concat_ranges(0, lengths) // config.sequence_blocks,
    )
    labels = blocks["main"].to_numpy().astype(np.float32)
    return BlockLabeller.fit(
        PageFeatures.from_columns(lengths, blocks), labels, config.steps, config.seed
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` in code points for each input row.

    Selected blocks are joined with newlines in document order. Null, empty or text-free HTML yields an empty
    string, and malformed markup is parsed on a best-effort basis. There is no limit on page length or nesting
    depth. IDs and URLs are passed through unchanged, and other columns are ignored regardless of name.
    """
    shared_labeller = share(pages.sparkSession, labeller)

    def extract_batch(html_pages: pa.Array) -> pa.Array:
        parsed = [extract_leaf_blocks(page) for page in html_pages.to_pylist()]
        is_main = iter(
            (shared_labeller.value.predict(PageFeatures.of(parsed)) >= 0.5).tolist()
        )
        return pa.array(
            [
                "\n".join([block.text for block in page if next(is_main)])
                for page in parsed
            ],
            pa.string(),
        )

    extracted = pages.select(
        "page_id", "url", make_text_udf(extract_batch, "string")("html").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
