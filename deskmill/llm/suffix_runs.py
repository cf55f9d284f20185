"""Encode and merge sorted runs of suffixes annotated with their longest common prefix (LCP) lengths.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Entry header: LCP length, remaining suffix length, left context length and occurrence count.
HEADER = "<IIIQ"
HEADER_BYTES = struct.calcsize(HEADER)
EXHAUSTED = -1


class Suffix(NamedTuple):
    """A truncated suffix (``text``), its left context (``lead``) and the pair's occurrence count (``copies``)."""

    text: bytes
    lead: bytes
    copies: int


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes match."""
    end = min(len(left), len(right))
    diff_bits = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def front_code(suffixes: Iterable[Suffix]) -> bytes:
    """Encode sorted suffixes as a run, omitting the prefix each one shares with its predecessor."""
    run, previous = bytearray(), b""
    for text, left_context, count in suffixes:
        lcp = common_prefix(previous, text)
        run += (
            struct.pack(HEADER, lcp, len(text) - lcp, len(left_context), count)
            + text[lcp:]
            + left_context
        )
        previous = text
    return bytes(run)


def read_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Decode a front-coded run into (LCP, suffix) pairs."""
    offset, text = 0, b""
    while offset < len(run):
        lcp, tail_length, context_length, count = struct.unpack_from(
            HEADER, run, offset
        )
        text_end = offset + HEADER_BYTES + tail_length
        text = text[:lcp] + run[text_end - tail_length : text_end]
        offset = text_end + context_length
        yield lcp, Suffix(text, run[text_end:offset], count)


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs with an LCP loser tree, yielding each suffix with its LCP in the merged order.

    Each run's head tracks its LCP with the suffix it last lost to. All entries on a new head's path to the root lost
    to the last output, so the longer LCP wins without a string comparison, and ties compare only the bytes after it.
    """
    sentinel = (EXHAUSTED, None)
    first_entries = [next(run, sentinel) for run in runs] or [sentinel]
    lcps, heads = map(list, zip(*first_entries))

    def compare_heads(i: int, j: int) -> tuple[int, int]:
        """Return the (winner, loser) run indices, updating the loser's LCP if needed."""
        if lcps[i] != lcps[j] or lcps[i] == EXHAUSTED:
            return (i, j) if lcps[i] > lcps[j] else (j, i)
        left, right = heads[i].text, heads[j].text
        lcp = common_prefix(left, right, lcps[i])
        winner, loser = (
            (i, j) if left[lcp : lcp + 1] <= right[lcp : lcp + 1] else (j, i)
        )
        lcps[loser] = lcp
        return winner, loser

    num_runs = len(heads)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while lcps[winner] != EXHAUSTED:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], sentinel)
        node = num_runs + winner
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])
