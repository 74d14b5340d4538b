import html
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm.block_labeller import BlockLabeller, PageFeatures
from pulsegrid.llm.extraction import LabellerTraining, extract_main_text, train_labeller
from pulsegrid.llm.html_blocks import extract_leaf_blocks
from pulsegrid.llm.lstm import Lstm, time_steps
from pulsegrid.llm.queries import read_corpus_table
from tests.llm.corpus import row_multiset

PAGES_SCHEMA = "page_id long, url string, html string"

ARTICLE_BLOCKS = [
    "River levels fall after a dry spring",
    "The river stood lower this week than in any April on record, and barges now carry half of their usual load.",
    "What the farmers say",
    "Growers along the valley have begun to ration water, although the forecast promises some rain for next month.",
    "Nobody expects that to be enough, and the council will meet on Monday to decide which wells may stay open.",
]
ARTICLE_TEMPLATE = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p>{{}}<p>{}</p>".format(
    *ARTICLE_BLOCKS
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>World news</a><li><a href=/s>Sport</a></ul>"
COMMENT_HTML = "<p>I have lived by this river for forty years and have never seen it so low, it worries me a lot.</p>"

# Synthetic pages with layouts that do not appear in the test dataset.
PAGE_LAYOUTS = {
    "landmarks": f"<header><h1>The Post</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_TEMPLATE.format('')}</article>"
    f"<section id=comments><h3>Comments</h3>{COMMENT_HTML}{COMMENT_HTML}</section></main><aside><h3>Most read</h3>{NAV_LINKS_HTML}</aside>"
    "<form><p>Get our letter each morning.</p><button>Join</button></form><footer>All rights reserved.</footer>",
    "names": f"<div class='cookie-banner'><p>We use cookies on this site.</p></div><div id=topMenu>{NAV_LINKS_HTML}</div>"
    f"<div class='post-content'>{ARTICLE_TEMPLATE.format('<div class=advert>Buy two pumps and get a third one free.</div>')}</div>"
    f"<div class=comment-list><div class=comment>{COMMENT_HTML}</div></div><div class=site-footer>Made in the valley</div>",
    "mute": f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div>{ARTICLE_TEMPLATE.format('')}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div>"
    "</div><div class=x3>&copy; 2020 The Valley Post</div>",
    "bare": ARTICLE_TEMPLATE.format(""),
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return train_labeller(read_corpus_table(spark, small_dir, "pages"))


def extract_block_texts(page: str | None) -> list[str]:
    return [block.text for block in extract_leaf_blocks(page)]


def test_extracts_blocks_from_malformed_html():
    page = """<!DOCTYPE html><title>no</title><SCRIPT>"</p><p>no"</script><!-- <p>no --><p title="a > b">A<b>B</b>
    &amp;lt; &#x1F600;<br>1 < 2<p>second</i></div><ul><li>x<li>y</ul>tail<p class='open"""
    assert extract_block_texts(page) == ["AB &lt; 😀 1 < 2", "second", "x", "y", "tail"]
    assert [block.element.tag for block in extract_leaf_blocks(page)] == [
        "p",
        "p",
        "li",
        "li",
        "",
    ]
    assert extract_block_texts("<div>" * 5000 + "deep" + "<a " * 20_000) == ["deep"]


def test_handles_unknown_tags_and_deep_nesting():
    page = "<p>A <picture><source><img></picture><math><mi>x</mi></math> and <my-note>more</my-note>.</p>"
    assert extract_block_texts(page) == ["A x and more."]
    nav_block, article_block = extract_leaf_blocks(
        "<div>" * 2000 + "<nav>menu</nav><article>story</article>" + "</ul>" * 2000
    )
    assert (nav_block.element.path[0], article_block.element.path[0]) == (
        "nav",
        "article",
    )


def test_wrapper_elements_do_not_change_extracted_text(
    spark, labeller, small_dir, given_rows
):
    sample_pages = [page for page, in given_rows(small_dir, "pages", "html")][:50]
    body_pattern = re.compile("(?s)(?<=<body>).+(?=</body>)")
    wrappers = [
        r"\g<0>",
        r"<div class='overflow-hidden'>\g<0></div>",
        r"<form id=all>\g<0></form>",
    ]
    variants = [
        (n, body_pattern.sub(wrapper, page))
        for wrapper in wrappers
        for n, page in enumerate(sample_pages)
    ]
    wrapped_article_page = re.sub(
        "<main>.*</aside>",
        r"<form class=has-sidebar>\g<0></form>",
        PAGE_LAYOUTS["landmarks"],
    )
    pages_df = spark.createDataFrame(
        [(n, None, page) for n, page in [*variants, (-1, wrapped_article_page)]],
        PAGES_SCHEMA,
    )
    texts = set(
        row_multiset(extract_main_text(pages_df, labeller).select("page_id", "text"))
    )
    assert (
        len(texts) == len(sample_pages) + 1
        and (-1, "\n".join(ARTICLE_BLOCKS)) in texts
        and all(text for _, text in texts)
    )


def test_packed_lstm_matches_reference_loop():
    rng = np.random.default_rng(17)
    lstm = Lstm.random(3, 4, rng)
    lengths = np.array([2, 0, 5, 1, 5])
    inputs = rng.normal(size=(lengths.sum(), 3))
    for steps, direction in zip(time_steps(lengths), (1, -1)):
        expected = np.empty((len(inputs), 4))
        for rows in np.split(np.arange(len(inputs)), lengths.cumsum()):
            hidden = cell = np.zeros(4)
            for row in rows[::direction]:
                preactivations = (
                    inputs[row] @ lstm.input_weights
                    + hidden @ lstm.state_weights
                    + lstm.bias
                )
                *gates, candidate = np.split(preactivations, 4)
                input_gate, forget_gate, output_gate = 1 / (
                    1 + np.exp(-np.array(gates))
                )
                cell = forget_gate * cell + input_gate * np.tanh(candidate)
                expected[row] = hidden = output_gate * np.tanh(cell)
        assert np.allclose(lstm.forward(inputs, steps), expected)


def test_removes_boilerplate_and_preserves_article_text_on_unseen_pages(
    spark, labeller, large_dir, given_rows
):
    def extract_article_text(page: str) -> str:
        article_html = re.sub(
            "</?b>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article_html)
                ),
            )
        )

    result = extract_main_text(
        read_corpus_table(spark, large_dir, "pages"), labeller
    ).collect()
    expected = {
        page_id: extract_article_text(page)
        for page_id, page in given_rows(large_dir, "pages", "page_id", "html")
    }
    assert len(result) == len(expected) and all(
        row.n_chars == len(row.text) for row in result
    )
    assert np.mean([row.text == expected[row.page_id] for row in result]) >= 0.998


def test_generalizes_to_unseen_layouts(spark, labeller):
    pages_df = spark.createDataFrame(
        [(0, layout, page) for layout, page in PAGE_LAYOUTS.items()], PAGES_SCHEMA
    )
    result = {
        row.url: row.text.split("\n")
        for row in extract_main_text(pages_df, labeller).collect()
    }
    assert result == dict.fromkeys(PAGE_LAYOUTS, ARTICLE_BLOCKS)


def test_handles_edge_case_pages(spark, labeller):
    long_page = (
        f"<nav>{NAV_LINKS_HTML}</nav><article>"
        + f"<p>{ARTICLE_BLOCKS[1]}" * 10_000
        + "</article><footer>End</footer>"
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<script>x"),
        (2, "u", ""),
        (3, "u", long_page),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"text": F.lit(1), "n_chars": F.lit(2)}
    )
    expected = [(*row[:2], "") for row in rows[:-1]] + [
        (3, "u", "\n".join([ARTICLE_BLOCKS[1]] * 10_000))
    ]
    assert row_multiset(
        extract_main_text(pages_df, labeller).drop("n_chars")
    ) == row_multiset(expected)


def test_training_and_extraction_handle_empty_input(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        extract_main_text(
            pages_df, train_labeller(pages_df, LabellerTraining(layouts=5, steps=2))
        ).collect()
        == []
    )


def test_block_predictions_use_bidirectional_context(labeller):
    block = f"<div>{COMMENT_HTML}</div>"
    article = f"<article>{ARTICLE_TEMPLATE.format('')}</article>"
    features = PageFeatures.of(
        [
            extract_leaf_blocks(page)
            for page in (block, article + block, block + article)
        ]
    )
    probabilities = labeller.predict(
        replace(
            features,
            measures=np.tile(features.measures[0], (len(features.measures), 1)),
        )
    )
    standalone, after_article, before_article = probabilities[[0, 6, 7]]
    assert len({standalone, after_article, before_article}) == 3


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(18)
    parameters = [
        rng.normal(0, 0.3, param.shape)
        for param in BlockLabeller.random(rng).parameters
    ]
    model = BlockLabeller(
        *parameters[:2], (Lstm(*parameters[2:5]), Lstm(*parameters[5:8])), parameters[8]
    )
    features = PageFeatures.of(
        [extract_leaf_blocks(page) for page in ("", *PAGE_LAYOUTS.values())]
    )
    labels = rng.integers(0, 2, features.lengths.sum())

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.predict(features))).mean()

    for parameter, gradient in zip(
        parameters, model.gradients(features, labels, 1.0), strict=True
    ):
        baseline_loss = compute_loss()
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        parameter += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        parameter -= perturbation
