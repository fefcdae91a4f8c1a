"""Suffix sorting by grouping: linear work, and no renaming of symbols."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_order(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order.

    The last symbol must be smaller than all others. Suffixes are kept in
    groups, ordered by the prefix that their members are known to share. From
    the greatest group down, each member points to the closest suffix before it
    of a smaller group; those move up into groups of their own, right behind
    the one they leave, as their shared prefix grows by that of the group at
    hand. In the end a group's members share their longest Lyndon prefix, and
    one pass over the groups puts every suffix in its place.
    """
    groups, previous = _lyndon_groups(text)
    order, free, placed = [len(text) - 1] * len(text), list(range(len(text))), bytearray(len(text))
    placed[-1:] = b"\1"
    for rank in range(len(text)):
        suffix = order[rank] - 1
        while suffix >= 0 and not placed[suffix]:
            group = groups[suffix]
            order[free[group]] = suffix
            free[group] += 1
            placed[suffix] = 1
            suffix = previous[suffix]
    return order


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """Each suffix's group, named by its first rank, and its previous suffix of a smaller group."""
    n = len(text)
    ranked = sorted(range(n), key=text.__getitem__)
    rank_of, group_of, size, previous = [0] * n, [0] * n, [0] * n, [-1] * n
    group = 0
    for rank, suffix in enumerate(ranked):
        if rank and text[suffix] != text[ranked[rank - 1]]:
            group = rank
        rank_of[suffix], group_of[suffix] = rank, group
        size[group] += 1
    end = n
    while end:
        group = group_of[ranked[end - 1]]
        followers: dict[int, int] = {}  # how often the group's prefix follows each smaller suffix
        for suffix in sorted(ranked[group:end]):
            before = suffix - 1
            while before >= 0 and group_of[before] >= group:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                followers[before] = followers.get(before, 0) + 1
        by_count: dict[int, list[int]] = {}
        for suffix, count in followers.items():
            by_count.setdefault(count, []).append(suffix)
        for count in sorted(by_count, reverse=True):
            _move_up(by_count[count], ranked, rank_of, group_of, size)
        end = group
    return group_of, previous


def _move_up(suffixes: list[int], ranked: list[int], rank_of: list[int], group_of: list[int], size: list[int]) -> None:
    """Give the suffixes new groups, one behind each group that they leave."""
    moved: dict[int, int] = {}
    for suffix in suffixes:
        group = group_of[suffix]
        moved[group] = moved.get(group, 0) + 1
        to, at = group + size[group] - moved[group], rank_of[suffix]
        ranked[at], rank_of[ranked[to]] = ranked[to], at
        ranked[to], rank_of[suffix] = suffix, to
    for group, count in moved.items():
        if count < size[group]:
            size[group] -= count
            size[group + size[group]] = count
        else:
            moved[group] = 0  # all of it moved: it stays as it is
    for suffix in suffixes:
        group = group_of[suffix]
        if moved[group]:
            group_of[suffix] = group + size[group]
