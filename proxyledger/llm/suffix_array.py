"""Non-recursive suffix sorting by Lyndon grouping (Baier, "Linear-time Suffix Sorting", 2016)."""

from __future__ import annotations

from collections import defaultdict


def build_suffix_array(text: bytes) -> list[int]:
    """Return the start offsets of all suffixes of `text`, sorted lexicographically by suffix."""
    return _induce_suffix_order(*_group_by_lyndon_prefix(text))


def _group_by_lyndon_prefix(text: bytes) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID and previous-smaller pointer (the nearest preceding suffix in a lower group).

    A group's ID is its first index in the suffix order. Suffixes are initially grouped by first byte,
    and groups are processed in descending order. When a group is reached, its common prefix is the
    longest Lyndon word starting at each member, and it extends the prefix of the suffixes they point to.
    Those suffixes move to new groups at the end of their current group, ordered by incoming pointer count.

    Index 0 is reserved for the empty suffix. Its entry, `group_ids[-1]`, is the sentinel for leftward scans.
    """
    num_suffixes = len(text) + 1
    group_ids = [0] * num_suffixes
    prev_smaller = [-1] * num_suffixes
    group_sizes = [0] * num_suffixes
    members: list[list[int] | None] = [None] * num_suffixes
    by_first_byte = defaultdict(list)
    for suffix, byte in enumerate(text):
        by_first_byte[byte].append(suffix)
    group_id = 1
    for _, suffixes in sorted(by_first_byte.items()):
        members[group_id], group_sizes[group_id] = suffixes, len(suffixes)
        for suffix in suffixes:
            group_ids[suffix] = group_id
        group_id += len(suffixes)

    for group_id in range(len(text), 0, -1):
        if members[group_id] is None:
            continue
        sort_key_by_suffix: dict[int, int] = {}
        for suffix in members[group_id]:
            if group_ids[suffix] == group_id:
                previous = suffix - 1
                while group_ids[previous] >= group_id:
                    previous = prev_smaller[previous]
                prev_smaller[suffix] = previous
                # The packed key sorts by pointer count, then by group ID.
                sort_key_by_suffix[previous] = (
                    sort_key_by_suffix.get(previous, group_ids[previous]) + num_suffixes
                )
        sort_key_by_suffix.pop(-1, None)
        suffixes_by_sort_key = defaultdict(list)
        for suffix, sort_key in sort_key_by_suffix.items():
            suffixes_by_sort_key[sort_key].append(suffix)
        for sort_key in sorted(suffixes_by_sort_key, reverse=True):
            old_group_id = sort_key % num_suffixes
            suffixes = suffixes_by_sort_key[sort_key]
            group_sizes[old_group_id] -= len(suffixes)
            new_group_id = old_group_id + group_sizes[old_group_id]
            members[new_group_id], group_sizes[new_group_id] = suffixes, len(suffixes)
            for suffix in suffixes:
                group_ids[suffix] = new_group_id
    return group_ids, prev_smaller


def _induce_suffix_order(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Build the suffix array by induced sorting.

    For each suffix in ascending order, append the suffixes whose Lyndon prefix ends just before it to their groups.
    """
    suffix_array = [len(group_ids) - 1] * len(group_ids)
    next_free_index = list(range(len(group_ids)))
    for suffix in suffix_array:
        previous = suffix - 1
        while group_id := group_ids[previous]:
            suffix_array[next_free_index[group_id]] = previous
            next_free_index[group_id] += 1
            group_ids[previous] = 0
            previous = prev_smaller[previous]
    return suffix_array[1:]
