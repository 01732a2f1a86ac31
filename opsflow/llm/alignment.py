"""Chaining and alignment of the matches between a text and an earlier source."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress, count, pairwise, product
from typing import NamedTuple


class Match(NamedTuple):
    """An alignment of a text's word span ``[start, end)`` to a source span, with its edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


class FenwickMax:
    """Fenwick tree for prefix maximum queries over indices 1 to ``size``. Values only increase."""

    def __init__(self, size: int, min_value: tuple):
        self._tree = [min_value] * (size + 1)
        self._least = min_value

    def raise_to(self, index: int, value: tuple) -> None:
        tree = self._tree
        while index < len(tree) and tree[index] < value:
            tree[index] = value
            index += index & -index

    def up_to(self, index: int) -> tuple:
        tree, max_value = self._tree, self._least
        while index:
            if tree[index] > max_value:
                max_value = tree[index]
            index &= index - 1
        return max_value


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> list[tuple[float, list[Match]]]:
    """Group exact matches into collinear chains and return ``(score, chain)`` pairs, best first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    Since the gap cost is linear in position, a match's best predecessor is a prefix maximum over
    source positions, among matches already ended in the text (Abouelhoda and Ohlebusch, 2005).
    """
    if len(matches) == 1:
        return [(float(matches[0].end - matches[0].start), list(matches))]
    matches = sorted(matches)
    indices_by_end = sorted(
        range(len(matches)), key=lambda i: matches[i].end, reverse=True
    )
    source_ends = sorted({match.source_end for match in matches})
    tree = FenwickMax(len(source_ends), (float("-inf"), -1))
    scores, predecessors = [], []
    for match in matches:
        while matches[indices_by_end[-1]].end <= match.start:
            prior_match = matches[i := indices_by_end.pop()]
            value = scores[i] + gap_cost * (prior_match.end + prior_match.source_end)
            tree.raise_to(bisect_right(source_ends, prior_match.source_end), (value, i))
        value, i = tree.up_to(bisect_right(source_ends, match.source_start))
        prefix_score = value - gap_cost * (match.start + match.source_start)
        scores.append(match.end - match.start + max(prefix_score, 0.0))
        predecessors.append(i if prefix_score > 0 else -1)

    chains, visited = [], {-1}
    for tail in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain, i = [], tail
        while i not in visited:
            visited.add(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            chains.append((scores[tail] - (scores[i] if i >= 0 else 0), chain[::-1]))
    return sorted(chains, reverse=True)


def align_chain(
    text: list[int],
    source: list[int],
    chain: Sequence[Match],
    edit_cost: float,
    max_drop: float,
    bounds: slice = slice(None),
) -> Iterator[Match]:
    """Align a chain's gaps and extend its ends, splitting it where a gap needs too many edits.

    An alignment's score is its word count minus ``edit_cost`` per substitution, insertion or
    deletion. The score never goes below 0, and no gap may lower it by more than ``max_drop``. End
    extension is limited to the ``bounds`` slice of the text.
    """
    segment, covered_end = chain[0], 0
    for match in [*chain[1:], None]:
        if match is not None:
            gap = text[segment.end : match.start]
            score_budget = (
                segment.end
                - segment.start
                + match.end
                - match.start
                - edit_cost * segment.edits
            )
            max_edits = (len(gap) + min(score_budget, max_drop)) / edit_cost
            edits = edit_distance(
                gap, source[segment.source_end : match.source_start], max_edits
            )
            if edits is not None:
                edits += segment.edits
                segment = Match(
                    segment.start,
                    match.end,
                    segment.source_start,
                    match.source_end,
                    edits,
                )
                continue
        if segment.end > covered_end:
            forward = text[segment.end : bounds.stop], source[segment.source_end :]
            backward = (
                text[bounds.start : segment.start][::-1],
                source[: segment.source_start][::-1],
            )
            right, left = (
                _xdrop_extend(*side, edit_cost, max_drop)
                for side in (forward, backward)
            )
            covered_end = segment.end + right.end
            yield Match(
                segment.start - left.end,
                covered_end,
                segment.source_start - left.source_end,
                segment.source_end + right.source_end,
                segment.edits + left.edits + right.edits,
            )
        segment = match


def extend_to_length(
    text: list[int], source: list[int], seed: Match, edit_cost: float, words: int
) -> Match:
    """Return the best alignment around ``seed`` that is at least ``words`` words long.

    Falls back to ``seed`` if no such alignment scores at least 0. At the maximum edit density,
    extending adds no score, so the best unconstrained alignment covers little of the passage.
    """
    forward = text[seed.end :], source[seed.source_end :]
    backward = text[: seed.start][::-1], source[: seed.source_start][::-1]
    candidate_ends = [
        _find_candidate_ends(*side, edit_cost, words) for side in (forward, backward)
    ]
    if not any(
        seed.end - seed.start + i + j
        >= max(words, edit_cost * (seed.edits + right_edits + left_edits))
        for (i, right_edits), (j, left_edits) in product(*candidate_ends)
    ):
        return seed
    max_edits = int((2 * words - 1) / edit_cost) - seed.edits
    extensions = [
        _iter_prefix_alignments(a[: ends[-1][0]], b, edit_cost, words, max_edits)
        for (a, b), ends in zip((forward, backward), candidate_ends, strict=True)
    ]
    candidates = [
        Match(
            seed.start - left.end,
            seed.end + right.end,
            seed.source_start - left.source_end,
            seed.source_end + right.source_end,
            seed.edits + left.edits + right.edits,
        )
        for right, left in product(*extensions)
    ]
    scored = [
        (m.end - m.start - edit_cost * m.edits, m.end - m.start, m) for m in candidates
    ]
    eligible = [
        (score, size, m) for score, size, m in scored if score >= 0 and size >= words
    ]
    return max(eligible)[2] if eligible else seed


def _find_candidate_ends(
    a: list[int], b: list[int], edit_cost: float, max_loss: float
) -> list[tuple[int, int]]:
    """Return candidate prefix alignment ends in ``a``, each with a lower bound on its edit count.

    An edit breaks at most two bigrams, so the number of shared bigrams bounds the search range.
    Each word that is missing from ``b``, or beyond its length, also requires an edit.
    """
    ends = compress(count(2), map(set(pairwise(b)).__contains__, pairwise(a)))
    unmatched_bigrams = {
        end: end - 2 - num_shared for num_shared, end in enumerate(ends)
    }
    viable_ends = (
        end
        for end, n in unmatched_bigrams.items()
        if edit_cost * n / 2 - end <= max_loss
    )
    a = a[: max(viable_ends, default=1)]
    shared_word_counts = list(accumulate(map(set(b).__contains__, a), initial=0))
    max_end_by_edits = {0: _advance_diagonal(a, b, 0, 0)}
    for end, n in unmatched_bigrams.items():
        if end <= len(a):
            max_end_by_edits[
                max((n + 1) // 2, end - shared_word_counts[end], end - len(b))
            ] = end
    return [(end, edits) for edits, end in max_end_by_edits.items()]


def _iter_prefix_alignments(
    a: list[int], b: list[int], edit_cost: float, max_loss: float, most: int
) -> Iterator[Match]:
    """Yield the longest prefix alignment for each edit count up to ``most``.

    Alignments with edits must end in a matching bigram, since single words often match by chance.
    """
    end = _advance_diagonal(a, b, 0, 0)
    wavefront = {0: end}
    yield Match(0, end, 0, end)
    for edits in range(1, most + 1):
        if end == len(a) or not wavefront:
            return
        min_pos = edit_cost * edits - max_loss
        wavefront = _advance(
            a, b, {diag: pos for diag, pos in wavefront.items() if pos + 1 >= min_pos}
        )
        ends = [
            (pos, pos + diag)
            for diag, pos in wavefront.items()
            if pos > 1 and pos + diag > 1
        ]
        if ends := [
            (i, j) for i, j in ends if a[i - 1] == b[j - 1] and a[i - 2] == b[j - 2]
        ]:
            end, source_end = max(ends)
            yield Match(0, end, 0, source_end, edits)


def edit_distance(a: list[int], b: list[int], most: float) -> int | None:
    """Return the Levenshtein distance between ``a`` and ``b``, or None if it exceeds ``most``."""
    if a == b:
        return 0
    wavefront = {0: _advance_diagonal(a, b, 0, 0)}
    edits = 0
    while wavefront.get(len(b) - len(a)) != len(a):
        edits += 1
        if edits > most:
            return None
        wavefront = _advance(a, b, wavefront)
    return edits


def _xdrop_extend(
    a: list[int], b: list[int], edit_cost: float, max_drop: float
) -> Match:
    """Return the best prefix alignment, pruning paths more than ``max_drop`` below its score."""
    wavefront, edits = {0: _advance_diagonal(a, b, 0, 0)}, 0
    best, best_score = Match(0, 0, 0, 0), 0.0
    while wavefront:
        diag = max(wavefront, key=wavefront.get)
        if (score := wavefront[diag] - edit_cost * edits) > best_score:
            best = Match(0, wavefront[diag], 0, wavefront[diag] + diag, edits)
            best_score = score
        edits += 1
        if min(len(a), len(b) + edits) - edit_cost * edits <= best_score:
            break
        min_pos = best_score - max_drop + edit_cost * edits
        wavefront = _advance(
            a, b, {diag: pos for diag, pos in wavefront.items() if pos + 1 >= min_pos}
        )
    return best


def _advance(a: list[int], b: list[int], wavefront: dict[int, int]) -> dict[int, int]:
    """Advance the wavefront by one edit, returning the furthest position in ``a`` per diagonal."""
    next_wavefront: dict[int, int] = {}
    for diag, pos in wavefront.items():
        for next_diag, next_pos in (
            (diag, pos + 1),
            (diag - 1, pos + 1),
            (diag + 1, pos),
        ):
            if next_wavefront.get(next_diag, -1) < next_pos <= len(
                a
            ) and next_pos + next_diag <= len(b):
                next_wavefront[next_diag] = next_pos
    return {
        diag: _advance_diagonal(a, b, pos, diag) for diag, pos in next_wavefront.items()
    }


def _advance_diagonal(a: list[int], b: list[int], pos: int, diag: int) -> int:
    limit = min(len(a), len(b) - diag)
    while pos < limit and a[pos] == b[pos + diag]:
        pos += 1
    return pos
