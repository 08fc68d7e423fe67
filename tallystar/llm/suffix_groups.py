"""Batched suffix array construction for many short strings, using greedy grouping (GSACA).

See Baier, "Linear-time Suffix Sorting" (CPM 2016). The first phase processes groups in descending order and finds each
member's previous smaller suffix, which leaves the suffixes grouped by their longest Lyndon prefix. The second phase
induces each group's order from the lower groups. No alphabet renaming or recursion is needed.

The groups of one string must be processed sequentially, so the NumPy code is vectorized across strings instead: each
string is a lane, and each iteration processes the current group of every lane.
"""

from collections.abc import Iterator

import numpy as np

from tallystar.llm.batches import find_runs, sizes_to_offsets, concat_ranges


def build_suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each string's suffix array as positions in ``data``, a concatenation of byte strings of the given sizes."""
    # Prefix each lane with a sentinel that sorts before any byte and also terminates the previous lane.
    sentinels = sizes_to_offsets(sizes + 1)[:-1]
    lane_ids = np.repeat(np.arange(len(sizes)), sizes + 1)
    symbols = lane_ids * 257 + np.insert(
        data.astype(np.int16) + 1, sizes_to_offsets(sizes)[:-1], 0
    )

    rank = np.zeros(len(symbols) + 1, dtype=np.int32)
    suffixes = np.empty(len(symbols), dtype=np.int64)
    for slots, members, sort_keys, remainders in reversed(
        list(_iter_lyndon_groups(_SuffixGroups(symbols), sentinels, sizes))
    ):
        # Members share a Lyndon prefix, so sort by its repeat count and then by the rank of the remaining suffix.
        sorted_members = members[
            np.argsort(sort_keys * len(rank) + rank[remainders], kind="stable")
        ]
        suffixes[slots], rank[sorted_members] = sorted_members, slots
    return np.delete(suffixes - lane_ids - 1, sentinels)


class _SuffixGroups:
    """An ordered partition of suffixes into groups. A group's ID is its first slot in the suffix array.

    Each group's member list is written once, in text order. Members that have moved to another group are skipped on read.
    """

    def __init__(self, symbols: np.ndarray):
        self.group_of, self.size, self.ending_at = np.empty(
            (3, len(symbols)), dtype=np.int32
        )
        self.list_start, self.list_size = np.empty((2, len(symbols)), dtype=np.int32)
        self.lists = np.empty(2 * len(symbols), dtype=np.int64)
        self.listed = 0
        order = np.argsort(symbols, kind="stable")
        self._create(*find_runs(symbols[order]), order)

    def members(self, groups: np.ndarray) -> np.ndarray:
        sizes = self.list_size[groups]
        candidates = self.lists[concat_ranges(self.list_start[groups], sizes)]
        return candidates[self.group_of[candidates] == np.repeat(groups, sizes)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups directly above their old ones, ordered by ascending repeat count."""
        old_groups = self.group_of[suffixes]
        sort_keys = old_groups.astype(np.int64) * len(self.size) + repeat_counts
        order = np.argsort(sort_keys, kind="stable")
        run_starts, num_moved = find_runs(old_groups[order])
        old_groups = old_groups[order[run_starts]]
        self.size[old_groups] = num_remaining = self.size[old_groups] - num_moved
        self.ending_at[(old_groups + num_remaining - 1)[num_remaining > 0]] = (
            old_groups[num_remaining > 0]
        )
        run_starts, run_lengths = find_runs(sort_keys[order])
        self._create(
            concat_ranges(old_groups + num_remaining, num_moved)[run_starts],
            run_lengths,
            suffixes[order],
        )

    def _create(
        self, groups: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        self.size[groups] = self.list_size[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self.group_of[members] = np.repeat(groups, sizes)
        self.list_start[groups] = self.listed + sizes_to_offsets(sizes)[:-1]
        self.lists[self.listed : self.listed + len(members)] = members
        self.listed += len(members)


def _iter_lyndon_groups(
    groups: _SuffixGroups, sentinels: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Finalize the highest unprocessed group of every lane on each iteration, until none remain.

    Yields the groups' slots, members, sort keys and remainders. A member's sort key increases with its group and with
    the number of consecutive repeats of its Lyndon prefix. Its remainder is the suffix that follows those repeats.
    """
    # Suffixes of unprocessed groups form a doubly linked list in text order, so a predecessor is never in a higher group.
    prev_suffix = np.arange(-1, len(groups.size), dtype=np.int32)
    next_suffix = prev_suffix + 2
    last_slots = (sentinels + sizes)[sizes > 0]
    sentinels = sentinels[sizes > 0]
    while len(last_slots):
        group_ids = groups.ending_at[last_slots]
        group_sizes = last_slots - group_ids + 1
        members = groups.members(group_ids)

        # Members that are adjacent in the list repeat the same prefix and share a previous smaller suffix.
        heads = np.flatnonzero(
            np.concatenate([[True], prev_suffix[members[1:]] != members[:-1]])
        )
        tails = np.append(heads[1:], len(members)) - 1
        repeat_counts = tails - heads + 1
        prev_smaller = prev_suffix[members[heads]]
        remainders = next_suffix[members[tails]]
        next_suffix[prev_smaller], prev_suffix[remainders] = remainders, prev_smaller
        groups.promote(prev_smaller, repeat_counts)

        sort_keys = (
            np.repeat(group_ids, group_sizes)
            + np.repeat(tails, repeat_counts)
            - np.arange(len(members))
        )
        yield concat_ranges(group_ids, group_sizes), members, sort_keys, np.repeat(
            remainders, repeat_counts
        )
        has_more_groups = group_ids - 1 > sentinels
        last_slots = group_ids[has_more_groups] - 1
        sentinels = sentinels[has_more_groups]
