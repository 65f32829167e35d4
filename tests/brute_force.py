"""Brute-force reference implementations of the library's distributed search algorithms."""

from collections import defaultdict
from itertools import count


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def nearest_sources(memberships: list[tuple], sources: set) -> list[tuple]:
    """Return (member, hops, nearest source) for each member in the (member, group) pairs.

    Runs one breadth-first search per source and breaks ties by the smallest source.
    """
    members_by_group = defaultdict(set)
    for member, group in memberships:
        if group is not None:
            members_by_group[group].add(member)
    all_members = {member for member, _ in memberships}
    source_distances = defaultdict(list)
    for source in sources & all_members:
        visited, frontier = set(), {source}
        for hops in count():
            if not frontier:
                break
            for member in frontier:
                source_distances[member].append((hops, source))
            visited |= frontier
            frontier = (
                set().union(
                    *[group for group in members_by_group.values() if group & frontier]
                )
                - visited
            )
    return [
        (member, *min(source_distances[member], default=(None, None)))
        for member in all_members
    ]
