"""T-occurrence search: find the ids that appear in at least T sorted inverted lists (Li, Lu and Lu, 2008).

Near-duplicates share long runs of shingles with identical inverted lists. These are stored once, with a weight.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from flightmart.llm.arrays import mix64, offsets_to_row_indices, find_run_offsets

# Cost of a binary search probe relative to a heap operation, as estimated in the paper.
_PROBE_COST = 0.0085


class InvertedList(NamedTuple):
    """Set ids in ascending order, where ``weight`` is the number of elements that occur in exactly those sets."""

    members: list[int]
    weight: int


class SimilaritySearch:
    """Inverted index over a ragged array of sets, for finding pairs with a Jaccard similarity of at least ``percent``."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, percent: int) -> None:
        self._percent = percent
        self._sizes = np.diff(offsets)
        self._lists = _build_inverted_lists(elements, offsets)
        self._shared = np.array(
            [
                sum(postings.weight for postings in set_lists)
                for set_lists in self._lists
            ]
        )

    def partners(self, query: int, candidate_mask: np.ndarray) -> list[int]:
        """Return the ids of the sets selected by ``candidate_mask`` that are similar to the set ``query``."""
        min_overlap = -(
            -self._percent * (self._sizes + self._sizes[query]) // (100 + self._percent)
        )
        candidates = np.flatnonzero(
            candidate_mask
            & (np.minimum(self._shared, self._shared[query]) >= min_overlap)
        )
        if not len(candidates):
            return []
        matches = divide_skip(
            self._lists[query], int(min_overlap[candidates].min()), candidates.tolist()
        )
        return [set_id for set_id, overlap in matches if overlap >= min_overlap[set_id]]

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the similarity graph.

        Each set is queried only against unvisited sets. A cluster of near-duplicates is therefore discovered from
        its most representative member, which avoids comparisons among the remaining members.
        """
        unvisited = 100 * self._shared >= self._percent * self._sizes
        for seed in np.argsort(-self._shared / self._sizes).tolist():
            stack = [seed] if unvisited[seed] else []
            unvisited[seed] = False
            while stack and unvisited.any():
                query = stack.pop()
                neighbors = self.partners(query, unvisited)
                unvisited[neighbors] = False
                stack += neighbors
                yield from ((query, neighbor) for neighbor in neighbors)


def divide_skip(
    lists: list[InvertedList], threshold: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield (set id, total weight) for each candidate whose lists have a total weight of at least ``threshold``.

    The longest lists are split off, keeping their combined weight below the threshold. The short lists are merged,
    and only ids that can still reach the threshold are looked up in the long lists by binary search.
    """
    short_lists = sorted(lists, key=lambda postings: len(postings.members))
    max_long_weight = min(
        threshold - 1,
        threshold / (_PROBE_COST * math.log2(len(short_lists[-1].members)) + 1),
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1].weight <= max_long_weight:
        long_weight += short_lists[-1].weight
        long_lists.append(short_lists.pop())
    # Weight the candidate list as much as all short lists combined, so the merge skips every non-candidate.
    candidate_list = InvertedList(
        candidates, sum(postings.weight for postings in short_lists)
    )
    for set_id, weight in _merge_skip(
        [candidate_list, *short_lists], candidate_list.weight + threshold - long_weight
    ):
        upper_bound = weight - candidate_list.weight + long_weight
        for members, list_weight in reversed(long_lists):
            position = bisect_left(members, set_id)
            if position == len(members) or members[position] != set_id:
                upper_bound -= list_weight
                if upper_bound < threshold:
                    break
        else:
            yield set_id, upper_bound


def _merge_skip(lists: list[InvertedList], threshold: int) -> Iterator[tuple[int, int]]:
    """Merge the lists with a min-heap, yielding (set id, total weight) for ids that reach ``threshold``.

    Lists whose combined weight is below the threshold skip ahead to the next id on the heap.
    """
    heap = [
        (members[0], list_index, 0) for list_index, (members, _) in enumerate(lists)
    ]
    heapify(heap)
    while heap:
        min_id, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == min_id or weight + lists[heap[0][1]].weight < threshold
        ):
            popped.append(heappop(heap))
            weight += lists[popped[-1][1]].weight
        if weight >= threshold:
            yield min_id, weight
        elif not heap:
            return
        next_id = min_id + 1 if weight >= threshold else heap[0][0]
        for _, list_index, position in popped:
            members = lists[list_index].members
            position = bisect_left(members, next_id, position)
            if position < len(members):
                heappush(heap, (members[position], list_index, position))


def _build_inverted_lists(
    elements: np.ndarray, offsets: np.ndarray
) -> list[list[InvertedList]]:
    """Return, for each set, the deduplicated inverted lists of the elements it shares with other sets."""
    order = np.argsort(elements, kind="stable")
    set_ids = offsets_to_row_indices(offsets)[order]
    run_offsets = find_run_offsets(elements[order])
    shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
    signatures = np.add.reduceat(mix64(set_ids), run_offsets[:-1])[shared_runs]
    _, first_indices, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    lists: list[list[InvertedList]] = [[] for _ in offsets[1:]]
    for run, weight in zip(shared_runs[first_indices].tolist(), weights.tolist()):
        postings = InvertedList(
            set_ids[run_offsets[run] : run_offsets[run + 1]].tolist(), weight
        )
        for set_id in postings.members:
            lists[set_id].append(postings)
    return lists
