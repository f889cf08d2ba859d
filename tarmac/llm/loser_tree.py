"""Front coding of sorted strings, and a k-way merge that reuses their longest common prefix (LCP) lengths.

Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Iterator, Sequence

# Each string is encoded as (LCP length with the previous string, remaining suffix).
SortedRun = Iterator[tuple[int, bytes]]

# Sentinel LCP length for an exhausted run; it loses every comparison.
_EXHAUSTED = -1


def common_prefix_length(a: bytes, b: bytes, start: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first `start` bytes match."""
    min_length = min(len(a), len(b))
    if start == min_length or a[start] != b[start]:
        return start
    diff_bits = int.from_bytes(a[start:min_length]) ^ int.from_bytes(
        b[start:min_length]
    )
    return min_length - (diff_bits.bit_length() + 7) // 8


def front_code(ordered: Sequence[bytes]) -> SortedRun:
    previous = b""
    for string in ordered:
        lcp = common_prefix_length(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge(runs: Sequence[SortedRun]) -> Iterator[tuple[int, int]]:
    """Yield (run index, LCP length with the previous string) for each string in merged order.

    Each node of the loser tree stores the loser of its match and that loser's LCP with the winner. The next
    string of the winning run replays the same path, with its LCP relative to the same winner. The string with
    the longer LCP sorts first, so most matches read no bytes, and ties only compare bytes past the known prefix.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [b""] * n_leaves

    def advance(run: int) -> int:
        lcp, suffix = (
            next(runs[run], (_EXHAUSTED, b"")) if run < len(runs) else (_EXHAUSTED, b"")
        )
        heads[run] = heads[run][:lcp] + suffix
        return lcp

    def play_match(node: int, run: int, lcp: int) -> tuple[int, int]:
        other_run, other_lcp = losers[node]
        if other_lcp > lcp:
            losers[node] = run, lcp
            return other_run, other_lcp
        if other_lcp == lcp != _EXHAUSTED:
            a, b = heads[run], heads[other_run]
            pair_lcp = common_prefix_length(a, b, lcp)
            if b[pair_lcp : pair_lcp + 1] < a[pair_lcp : pair_lcp + 1]:
                run, other_run = other_run, run
            losers[node] = other_run, pair_lcp
        return run, lcp

    losers = [(0, _EXHAUSTED)] * n_leaves
    winners = losers + [(run, advance(run)) for run in range(n_leaves)]
    for node in range(n_leaves - 1, 0, -1):
        losers[node] = winners[2 * node + 1]
        winners[node] = play_match(node, *winners[2 * node])
    run, lcp = winners[1]
    while lcp != _EXHAUSTED:
        yield run, lcp
        node, lcp = (n_leaves + run) >> 1, advance(run)
        while node:
            if losers[node][1] >= lcp:
                run, lcp = play_match(node, run, lcp)
            node >>= 1
