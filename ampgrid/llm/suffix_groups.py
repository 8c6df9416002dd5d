"""Suffix order by groups of equal Lyndon prefixes, in linear time.

A suffix's Lyndon prefix is its longest prefix that is smaller than all its own
suffixes; what follows it is a smaller suffix. First, suffixes are grouped by
this prefix, from the greatest group down: each member of a finished group
lengthens the prefix of the nearest smaller suffix before it. Then the groups'
order is emitted from the smallest suffix up: members of a group stand in the
order of the suffixes that follow their common prefix, which are known by then.
"""

from __future__ import annotations


def suffix_order(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order."""
    n = len(text)
    of = list(text)
    members: list[list[int]] = [[] for _ in range(256)]
    for at, group in enumerate(of):
        members[group].append(at)
    length = [1] * 256
    above = [*range(1, 256), -1]
    below = list(range(-1, 255))
    # Nearest position to the left that is in no finished group, shifted by one.
    smaller = list(range(n + 1))
    group = 255
    while group >= 0:
        own = [at for at in members[group] if of[at] == group]
        for at in own:
            smaller[at + 1] = at
        times: dict[int, int] = {}
        for at in own:
            root = at
            while smaller[root] != root:
                smaller[root] = smaller[smaller[root]]
                root = smaller[root]
            if root:
                times[root - 1] = times.get(root - 1, 0) + 1
        parts: dict[tuple[int, int], list[int]] = {}
        for at, k in times.items():
            parts.setdefault((-k, of[at]), []).append(at)
        for (k, old), moved in sorted(parts.items()) if len(parts) > 1 else parts.items():
            new = len(members)
            members.append(moved)
            length.append(length[old] - k * length[group])
            above.append(above[old])
            below.append(old)
            if above[old] >= 0:
                below[above[old]] = new
            above[old] = new
            for at in moved:
                of[at] = new
        members[group] = own
        group = below[group]
    return _emitted(n, of, members, length, above)


def _emitted(n: int, of: list[int], members: list[list[int]], length: list[int], above: list[int]) -> list[int]:
    free, place, group = [0] * len(members), 0, 0
    while group >= 0:
        free[group] = place
        place += len(members[group])
        group = above[group]
    # Suffixes whose Lyndon prefix ends at a position, as chained lists.
    first, following = [-1] * (n + 1), [-1] * n
    for at in range(n):
        end = at + length[of[at]]
        following[at] = first[end]
        first[end] = at
    order = [0] * n
    for step in range(-1, n):
        at = first[n if step < 0 else order[step]]
        while at >= 0:
            group = of[at]
            order[free[group]] = at
            free[group] += 1
            at = following[at]
    return order
