"""Front coding and k-way merging of sorted string runs, reusing longest common prefixes (LCPs).

See Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# The LCP length with the previous string, and the remaining bytes.
FrontCodedString = tuple[int, bytes]

_EXHAUSTED = -1


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``known`` bytes match."""
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    difference = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (difference.bit_length() + 7) // 8


def front_code(strings: Iterable[bytes]) -> Iterator[FrontCodedString]:
    """Encode each string as its LCP length with the previous string and the remaining bytes."""
    previous = b""
    for string in strings:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(runs: Sequence[Iterable[FrontCodedString]]) -> Iterator[tuple[int, int]]:
    """Merge front-coded sorted runs with a loser tree.

    Yields, in sorted order, the index of each string's source run and its LCP length with the
    previous string.

    Every candidate on the last winner's path stores its LCP with that winner, and a run's next
    string gets it from the front coding. Of two candidates, the one with the longer LCP sorts
    first, so bytes are only compared on a tie, and then only after the common prefix.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    iterators = [iter(run) for run in runs] + [iter(())] * (num_leaves - len(runs))
    heads, lcps = [b""] * num_leaves, [0] * num_leaves

    def advance(run_index: int) -> None:
        lcps[run_index], tail = next(iterators[run_index], (_EXHAUSTED, b""))
        heads[run_index] = heads[run_index][: lcps[run_index]] + tail

    def compare_heads(first: int, second: int) -> tuple[int, int]:
        """Return ``(winner, loser)``, leaving the loser's LCP relative to the winner."""
        known_lcp = lcps[first]
        if known_lcp != lcps[second] or known_lcp == _EXHAUSTED:
            return (first, second) if known_lcp > lcps[second] else (second, first)
        lcp = common_prefix(heads[first], heads[second], known_lcp)
        if heads[first][lcp : lcp + 1] > heads[second][lcp : lcp + 1]:
            first, second = second, first
        lcps[second] = lcp
        return first, second

    for run_index in range(num_leaves):
        advance(run_index)
    winners = [0] * num_leaves + list(range(num_leaves))
    losers = [0] * num_leaves
    for node in range(num_leaves - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] != _EXHAUSTED:
        yield winner, lcps[winner]
        advance(winner)
        node = num_leaves + winner
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])
