"""Tests for word hashing and batch slicing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spyhop.llm.batches import ASCII_WHITESPACE, SLICE_BYTES, hash_words, iter_slices
from tests.llm.builders import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaaaab\x00é \n", max_size=80), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()), ASCII_WHITESPACE)
    words = [word for text in texts for word in split_words(text)]
    assert list(offsets[1:] - offsets[:-1]) == [
        len(split_words(text)) for text in texts
    ]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hash_depends_on_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    hashes, _ = hash_words(
        pa.array([a + b + c, a + c + b, b + a + c]), ASCII_WHITESPACE
    )
    assert len(set(hashes)) == 3


def test_long_text_gets_separate_slice():
    texts = pa.array(["a", "b", "c" * SLICE_BYTES, None, "d"])
    assert list(iter_slices(texts)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
