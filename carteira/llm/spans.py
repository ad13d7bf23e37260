"""Quick answers about a list of spans of a text."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate


class Spans:
    """Spans as (start, end), which may overlap. A question takes a binary search."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        ordered = sorted(spans)
        self.starts = [start for start, _ in ordered]
        #: The furthest end among the spans up to each one.
        self.reach = list(accumulate((end for _, end in ordered), max))

    def hold(self, start: int, end: int) -> bool:
        """Whether one of the spans holds all of start to end."""
        before = bisect_right(self.starts, start)
        return before > 0 and self.reach[before - 1] >= end

    def touch(self, start: int, end: int) -> bool:
        """Whether one of the spans shares a character with start to end."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start
