"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    low: float
    high: float
    previous_lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, sum) for each maximal-scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side
    of it. Each has a positive sum greater than that of any proper subsegment.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[_Candidate] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        low = prefix_sums[position]
        high = prefix_sums[position + 1]
        prev_index = len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index].low >= low:
                prev_index = stack[prev_index].previous_lower
            if prev_index < 0 or stack[prev_index].high >= high:
                break
            to_merge = stack[prev_index]
            del stack[prev_index:]
            start = to_merge.start
            low = to_merge.low
            prev_index = to_merge.previous_lower
        stack.append(_Candidate(start, position + 1, low, high, prev_index))
    return [
        (segment.start, segment.end, float(segment.high - segment.low))
        for segment in stack
    ]
