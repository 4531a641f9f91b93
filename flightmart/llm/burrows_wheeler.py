"""Find fixed-length repeats using the Burrows-Wheeler transform (Beller, Gog, Ohlebusch and Schnattinger, 2013).

Rows that share a prefix form an interval. A breadth-first backward search extends every interval by one byte and
visits the boundaries between adjacent rows in order of longest common prefix (LCP). The search stops at the
minimum length: rows not yet separated by a boundary share a prefix of that length.
"""

import numpy as np

from flightmart.llm.arrays import sliding_uint64, sizes_to_offsets, expand_ranges


def find_repeat_starts(
    text: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Flag ``eligible`` positions whose next ``length`` bytes also occur at an earlier eligible position."""
    suffix_array = sort_rotations(text, length)
    group_starts = np.flatnonzero(
        compute_bounded_lcp(text[suffix_array - 1], length) < length
    )
    candidates = np.where(eligible[suffix_array], suffix_array, len(text))
    is_repeat = np.append(eligible, False)
    is_repeat[np.minimum.reduceat(candidates, group_starts)] = False
    return is_repeat[:-1]


def sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array, sorted on the first ``depth`` bytes, using generalized prefix doubling."""
    keys = sliding_uint64(np.resize(text, len(text) + 8))[: len(text)].byteswap()
    prefix_length = 8
    while prefix_length < depth:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        ranks = np.empty(len(text), np.uint64)
        ranks[order] = sizes_to_offsets(sorted_keys[1:] != sorted_keys[:-1])
        bits = max(1, int(ranks[order[-1]]).bit_length())
        factor = min(64 // bits, -(-depth // prefix_length))
        keys = ranks
        for step in range(1, factor):
            keys = keys << bits | np.roll(ranks, -step * prefix_length)
        prefix_length *= factor
    return np.argsort(keys)


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP array: each row's common prefix length with the previous row, capped at ``limit``."""
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[order] = np.arange(size)
    same_byte = np.flatnonzero(np.diff(bwt[order]) == 0)
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[order[same_byte + 1]], next_occurrence[order[same_byte]] = (
        order[same_byte],
        order[same_byte + 1],
    )

    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(limit):
        # LF-mapping the first and last occurrence of each byte in an interval gives the extended interval's bounds.
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        unvisited = lcp[ends] == limit
        starts, ends = starts[unvisited], ends[unvisited]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]
