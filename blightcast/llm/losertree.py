"""Merging of many sorted runs with one comparison per level of a tournament tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any


def merge_runs(runs: Iterable[Iterable[Any]]) -> Iterator[Any]:
    """Items of all sorted runs in order; of equal ones, those of earlier runs come first.

    Each inner node of the tree keeps the run that lost there.  The next item of
    the winning run plays only against the losers between its leaf and the root.
    """
    sources = [iter(r) for r in runs]
    heads: list[tuple] = []  # (0, item, run), or (1,) for a run that has ended

    def draw(run: int) -> tuple:
        for item in sources[run]:
            return 0, item, run
        return 1, run

    heads = [draw(run) for run in range(len(sources))]
    size = len(heads)
    losers: list[tuple] = [()] * size

    def play(node: int) -> tuple:
        if node >= size:
            return heads[node - size]
        left, right = play(2 * node), play(2 * node + 1)
        losers[node] = max(left, right)
        return min(left, right)

    if not size:
        return
    best = play(1) if size > 1 else heads[0]
    while best[0] == 0:
        _, item, run = best
        yield item
        best = draw(run)
        node = (run + size) // 2
        while node:
            if losers[node] < best:
                best, losers[node] = losers[node], best
            node //= 2
