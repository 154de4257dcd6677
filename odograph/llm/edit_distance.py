"""Bounded edit distance using banded bit-parallel dynamic programming (Hyyrö, 2003)."""

from collections.abc import Sequence


def common_prefix(one: Sequence, other: Sequence) -> int:
    """Return the length of the longest common prefix of two strings or lists."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def bounded_levenshtein(one: Sequence, other: Sequence, max_distance: int) -> int:
    """Return the Levenshtein distance of two strings or lists, capped at `max_distance + 1`.

    Each column of the DP matrix is stored as bit vectors of its +1 and -1 deltas, restricted to the
    diagonals within `max_distance` of the main one. The band shifts down one row per column.
    """
    if one == other:
        return 0
    length_diff = len(one) - len(other)
    if abs(length_diff) > max_distance:
        return max_distance + 1
    for _ in range(2):
        prefix_length = common_prefix(one, other)
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]

    band_mask = 2 ** (2 * max_distance + 1) - 1
    high_bit = 2 ** (2 * max_distance)
    vert_neg = 2**max_distance - 1
    vert_pos = band_mask ^ vert_neg
    distance = abs(length_diff)
    # Maps each element of `one` to the last row it occurred in and its band bitmask at that row.
    occurrences, default_entry = {}, (0, 0)
    for row in range(len(other) + max_distance):
        if row < len(one):
            last_row, positions = occurrences.get(one[row], default_entry)
            occurrences[one[row]] = row, positions >> (row - last_row) | high_bit
        if row < max_distance:
            continue
        last_row, positions = occurrences.get(other[row - max_distance], default_entry)
        match_mask = positions >> (row - last_row)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero >> (max_distance + length_diff) & 1
        if distance > max_distance:
            break
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance
