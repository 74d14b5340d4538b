import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.llm.arrays import bounded_slices, ngram_hashes, sliding_reduce
from pulsegrid.llm.text import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, word_ngrams, split_words

TEXTS = st.lists(
    st.none()
    | st.text("ab \n\té😀\x00", max_size=60)
    | st.text("ab", min_size=7, max_size=40)
)


@settings(deadline=None, max_examples=60)
@given(TEXTS)
def test_by_space_matches_reference_and_hashes_match_only_for_equal_words(texts):
    words = Words.by_space(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings.to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_by_letters_ignores_case_and_unicode_punctuation():
    words = Words.by_letters(
        pa.array(["“Größe”—it's 42!😀ÉTÉ «x»、y", *EDGE_CASE_TEXTS[:3]])
    )
    assert words.strings.to_pylist() == ["größe", "it", "s", "42", "été", "x", "y"]


def test_hashes_match_only_for_equal_ngrams():
    values = np.random.default_rng(0).integers(1, 3, 400).astype(np.uint64)
    for width in (1, 2, 5, 7):
        ngrams, hashes = word_ngrams(values.tolist(), width), ngram_hashes(
            values, width
        )
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )
        assert sliding_reduce(values, width, np.minimum).tolist() == [
            min(ngram) for ngram in ngrams
        ]
    assert len(ngram_hashes(values[:3], 50)) == 0


def test_bounded_slices_isolates_oversized_element():
    assert list(bounded_slices(np.array([2, 2, 9, 0, 1, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
