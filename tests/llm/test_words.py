"""Test vectorised word hashing against pure-Python tokenisation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from opsflow.llm.arrays import HashLookup, Ragged, splitmix64_hash
from opsflow.llm.words import Words, shingle_sets, iter_text_chunks
from tests.llm.corpus import words_of

TEXTS = st.lists(st.none() | st.text("abAÉé日\0 \n\t .", max_size=60), max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words(pa.array(texts, pa.string())).hashes()
    assert hashes.sizes.tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    pairs = set(zip(words, hashes.values, strict=True))
    assert len(pairs) == len(set(words)) == len(set(hashes.values))


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_shingle_set_sizes_match_reference(texts):
    expected_sizes = [
        (
            len({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))})
            if words
            else 0
        )
        for words in map(words_of, texts)
    ]
    assert (
        shingle_sets(pa.array(texts, pa.string()), 3).sizes.tolist() == expected_sizes
    )


def test_skip_punctuation_handles_unicode():
    texts = pa.array(["¿Qué?—“b2”、c_d!!", "qué b2 c d"])
    hashes = Words(texts, skip_punctuation=True).hashes()
    assert hashes.row(0).tolist() == hashes.row(1).tolist()


def test_chunking_does_not_split_rows():
    texts = ["a" * 2_000_000, None, "b", "c" * 600_000, ""]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})]))
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_as_sets_caps_duplicates_per_row():
    rows = Ragged.of_sizes(
        np.array([2, 1, 2, 2, 2, 2, 2, 3]), np.array([4, 0, 4, 0])
    ).as_sets(2)
    assert rows.to_arrow().to_pylist() == [[1, 2, 2], [], [2, 2, 3], []]


def test_lookup_finds_known_hashes_only():
    known = np.sort(splitmix64_hash(np.arange(5000)))
    unknown = splitmix64_hash(np.arange(5000, 9000))
    lookup = HashLookup(known)
    assert lookup.positions(known).tolist() == list(range(5000))
    assert set(lookup.positions(np.append(unknown, [2**63 - 1, -(2**63)]))) == {-1}
    assert set(HashLookup(known[:0]).positions(unknown)) == {-1}
