"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

Postings are computed in Spark. Each entry's impacts are normalized to sum to 1, so a query's score
is a fraction of the entry's BM25 self-score and one threshold works for any entry length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.arrays import HashLookup, concat_ranges, run_start_mask
from opsflow.operators.joins import salted_join


def with_impacts(postings: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Add a normalized BM25 ``impact`` to ``(entry, term, frequency, length)`` postings.

    ``length`` is the length of the entry.
    """
    num_entries, total_terms = postings.agg(
        F.count_distinct("entry"), F.sum("frequency")
    ).first()
    mean_length = total_terms / num_entries if num_entries else 1
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((num_entries - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = k1 * (1 - b + b * F.col("length") / mean_length)
    score = idf * F.col("frequency") * (k1 + 1) / (F.col("frequency") + length_norm)
    impact = score / F.sum(score).over(Window.partitionBy("entry"))
    return salted_join(postings, doc_freqs, ["term"], "entry").withColumn(
        "impact", impact
    )


class BlockMaxIndex:
    """Posting lists with the maximum impact per list and per block."""

    def __init__(self, postings: pa.Table, block_size: int = 16):
        terms, term_ids = np.unique(postings["term"].to_numpy(), return_inverse=True)
        self.entries, entry_ids = np.unique(
            postings["entry"].to_numpy(), return_inverse=True
        )
        self.lookup = HashLookup(terms)

        # Terminate each posting list with a zero-impact sentinel one past the last entry.
        self._end = len(self.entries)
        keys = np.append(
            self._key(term_ids, entry_ids), self._key(np.arange(len(terms)), self._end)
        )
        impacts = np.append(postings["impact"].to_numpy(), np.zeros(len(terms)))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = impacts[order]
        self._entry_at = self._keys % (self._end + 1)

        lengths = np.bincount(term_ids, minlength=len(terms)) + 1
        self._list_starts = np.cumsum(lengths) - lengths
        block_starts = np.flatnonzero(
            concat_ranges(np.zeros_like(lengths), lengths) % block_size == 0
        )
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

    def _key(self, group_ids: np.ndarray, entry_ids: np.ndarray | int) -> np.ndarray:
        return group_ids * (self._end + 1) + entry_ids

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, entry and score of all matches scoring at least ``threshold`` (> 0).

        ``query_ids`` and ``term_ids`` (positions from :attr:`lookup`) are parallel arrays. Each
        distinct pair gets one cursor, and the cursors of all queries advance in lockstep.
        """
        num_lists = max(len(self._list_starts), 1)
        pairs = np.sort(query_ids.astype(np.int64) * num_lists + term_ids)
        query_ids, term_ids = np.divmod(pairs[run_start_mask(pairs)], num_lists)
        cursors = self._list_starts[term_ids]
        num_queries = int(query_ids.max(initial=0)) + 1
        # Allow for floating-point error in the upper bounds so valid matches are not pruned.
        min_score = threshold - 1e-9
        results = [(query_ids[:0], self.entries[:0], np.zeros(0))]
        while True:
            active = self._entry_at[cursors] < self._end
            active &= (
                np.bincount(query_ids, self._list_max[term_ids] * active) >= min_score
            )[query_ids]
            if not active.any():
                return tuple(map(np.concatenate, zip(*results, strict=True)))
            active = np.flatnonzero(active)
            active = active[
                np.argsort(
                    self._key(query_ids[active], self._entry_at[cursors[active]])
                )
            ]
            query_ids = query_ids[active]
            term_ids = term_ids[active]
            cursors = cursors[active]
            entry_ids = self._entry_at[cursors]

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            upper_bound = np.cumsum(self._list_max[term_ids])
            upper_bound -= np.maximum.accumulate(
                (upper_bound - self._list_max[term_ids]) * run_start_mask(query_ids)
            )
            pivot = np.full(num_queries, self._end)
            np.minimum.at(
                pivot,
                query_ids[upper_bound >= min_score],
                entry_ids[upper_bound >= min_score],
            )

            # The maxima of the blocks that could contain the pivot give a tighter upper bound.
            in_prefix = entry_ids <= pivot[query_ids]
            prefix_queries = query_ids[in_prefix]
            prefix_terms = term_ids[in_prefix]
            pivot_keys = self._key(prefix_terms, pivot[prefix_queries])
            block_ids = np.searchsorted(self._block_last, pivot_keys)
            is_candidate = (
                np.bincount(prefix_queries, self._block_max[block_ids], num_queries)
                >= min_score
            )

            score_mask = is_candidate[prefix_queries]
            positions = np.searchsorted(self._keys, pivot_keys[score_mask])
            impacts = self._impacts[positions] * (
                self._keys[positions] == pivot_keys[score_mask]
            )
            scores = np.bincount(prefix_queries[score_mask], impacts, num_queries)
            hits = np.flatnonzero(scores >= min_score)
            results.append((hits, self.entries[pivot[hits]], scores[hits]))

            # If the bound is too low, skip to the next block boundary or the next list's cursor.
            next_entry = np.full(num_queries, self._end)
            np.minimum.at(
                next_entry,
                prefix_queries,
                self._block_last[block_ids] % (self._end + 1) + 1,
            )
            np.minimum.at(next_entry, query_ids[~in_prefix], entry_ids[~in_prefix])
            next_entry = np.minimum(
                np.where(is_candidate, pivot + 1, next_entry), self._end
            )
            cursors[in_prefix] = np.searchsorted(
                self._keys, self._key(prefix_terms, next_entry[prefix_queries])
            )
