"""Vectorized tokenization of text batches into 64-bit hashes of lowercased words."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opsflow.llm.arrays import Ragged, concat_ranges, run_start_mask, splitmix64_hash

#: Matches a word delimited by ASCII whitespace, in both Java and Python regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_ROLLING_FACTOR = np.int64(0x2545F4914F6CDD1D)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into small chunks by the byte size of ``text``. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = [
            *np.flatnonzero(run_start_mask(np.cumsum(sizes) // _CHUNK_BYTES)),
            len(batch),
        ]
        for start, end in zip(bounds, bounds[1:], strict=False):
            yield batch.slice(start, end - start)


class Words:
    """A batch of texts tokenized into words. A null text has no words.

    Words are whitespace-delimited, or with ``skip_punctuation`` are runs of letters and digits.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, skip_punctuation: bool = False
    ):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        # Padding separates the texts and keeps an 8-byte read in bounds from anywhere in a word.
        padded = pc.binary_join_element_wise(" ", lowercased, " " * 8, "")
        _, offsets_buffer, data_buffer = padded.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(padded) + 1)
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        word_mask = (
            _is_alphanumeric(data)
            if skip_punctuation
            else (data != 32) & (data - 9 > 4)
        )
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        self._starts = boundaries[0::2] + 1
        self._lengths = boundaries[1::2] - boundaries[0::2]
        self._offsets = np.searchsorted(self._starts, text_offsets)
        self._eights = np.ndarray(max(len(data) - 7, 0), "<i8", data, strides=(1,))

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Return each text's word hashes, optionally of only each word's first ``prefix_bytes``."""
        lengths = (
            self._lengths
            if prefix_bytes is None
            else np.minimum(self._lengths, prefix_bytes)
        )
        hashes = self._read(self._starts, lengths) + lengths * _ROLLING_FACTOR
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            counts = (lengths[long_idx] - 1) // 8
            idx = np.repeat(long_idx, counts)
            pos = 8 * concat_ranges(np.ones_like(counts), counts)
            blocks = self._read(self._starts[idx] + pos, lengths[idx] - pos)
            blocks = splitmix64_hash(blocks + pos * _ROLLING_FACTOR)
            hashes[long_idx] += np.add.reduceat(blocks, np.cumsum(counts) - counts)
        return Ragged(splitmix64_hash(hashes), self._offsets)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] << (64 - 8 * np.minimum(lengths, 8))


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word bytes in lowercased UTF-8 data.

    ASCII, Latin-1, general and CJK punctuation is excluded.
    """
    mask = (data - 97 < 26) | (data - 48 < 10) | (data >= 128)
    lead_idx = np.flatnonzero((data == 0xC2) | (data - 0xE2 < 2))
    latin_idx = lead_idx[data[lead_idx] == 0xC2]
    wide_idx = lead_idx[(data[lead_idx] != 0xC2) & (data[lead_idx + 1] == 0x80)]
    mask[
        np.concatenate([latin_idx, latin_idx + 1, wide_idx, wide_idx + 1, wide_idx + 2])
    ] = False
    return mask


def rolling_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive words."""
    window_count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:window_count].copy()
    for shift in range(1, n):
        hashes *= _ROLLING_FACTOR
        hashes += word_hashes[shift : shift + window_count]
    return splitmix64_hash(hashes)


def ngrams(words: Ragged, n: int) -> Ragged:
    """Return each text's word ``n``-gram hashes in order. Texts under ``n`` words have none."""
    sizes = np.maximum(words.sizes - n + 1, 0)
    ngram_starts = concat_ranges(words.offsets[:-1], sizes)
    return Ragged.of_sizes(rolling_hashes(words.values, n)[ngram_starts], sizes)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> Ragged:
    """Return each text's distinct word ``n``-gram hashes.

    A text with at least one word but fewer than ``n`` is padded to a single shingle.
    """
    words = Words(texts).hashes()
    pad_counts = np.where(words.sizes > 0, np.maximum(n - words.sizes, 0), 0)
    if pad_counts.any():
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_counts), 0)
        words = Ragged.of_sizes(padded, words.sizes + pad_counts)
    return ngrams(words, n).as_sets()
