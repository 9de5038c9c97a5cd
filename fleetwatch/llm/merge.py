"""Sorted runs of byte strings: front coding, and merging by common prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def front_code(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Of each string of a sorted run, the length it shares with the one before,
    the length of the rest, and the rests."""
    shared = [0, *map(common, run, run[1:])][:len(run)]
    rests = [s[k:] for s, k in zip(run, shared)]
    return np.array(shared, "<u2"), np.array([len(r) for r in rests], "<u2"), b"".join(rests)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray, bytes]]) -> Iterator[tuple[int, int]]:
    """Merge front-coded runs with a loser tree.  Yields, in sorted order, the
    run of each string and the length it shares with the string before.

    Every waiting string carries the length it shares with the last winner.  Of
    two strings the one sharing more is smaller, without looking at either; only
    at equal lengths are bytes compared, from that length on."""
    width = 1 << max(0, len(runs) - 1).bit_length()
    coded = [zip(s.tolist(), n.tolist()) for s, n, _ in runs]
    at = [0] * len(runs)
    now: list[bytes | None] = [None] * width
    share = [0] * width

    def advance(r: int) -> None:
        step = next(coded[r], None)
        if step is None:
            now[r] = None
            return
        share[r], rest = step
        now[r] = (now[r] or b"")[:share[r]] + runs[r][2][at[r]:at[r] + rest]
        at[r] += rest

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's share is then with the winner."""
        x, y = now[a], now[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if share[a] != share[b]:
            return (a, b) if share[a] > share[b] else (b, a)
        k = common(x, y, share[a])
        if x[k:k + 1] <= y[k:k + 1]:
            share[b] = k
            return a, b
        share[a] = k
        return b, a

    for r in range(len(runs)):
        advance(r)
    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if width > 1 else 0
    while now[best] is not None:
        yield best, share[best]
        advance(best)
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
