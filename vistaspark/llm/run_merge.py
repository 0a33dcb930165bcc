"""Merging sorted runs through a tree of losers."""

from __future__ import annotations

from collections.abc import Iterator

DONE = (1,)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """The run and the position in it of every entry, in ascending order; equal ones go by run.

    Each inner node of the tree keeps the run that lost there. After an entry is taken, only the
    matches on the way from its run to the root are played again, one comparison each.
    """
    k = len(runs)
    at = [0] * k
    heads = [(0, run[0], i) if run else DONE for i, run in enumerate(runs)]
    lost = [-1] * k

    def play(i: int) -> int:
        """The overall winner once run i has a new head. While the tree is built, empty nodes win."""
        node = (i + k) // 2
        while node:
            other = lost[node]
            if i >= 0 and (other < 0 or heads[other] < heads[i]):
                lost[node], i = i, other
            node //= 2
        return i

    best = -1
    for i in reversed(range(k)):
        best = play(i)
    while k and heads[best] is not DONE:
        yield best, at[best]
        at[best] += 1
        heads[best] = (0, runs[best][at[best]], best) if at[best] < len(runs[best]) else DONE
        best = play(best)
