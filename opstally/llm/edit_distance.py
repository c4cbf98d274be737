"""Approximate substring matching using exact edit distances."""

from collections import defaultdict


def split_pattern(pattern: str, num_segments: int) -> list[str]:
    """Split ``pattern`` into segments of nearly equal length. An edit affects at most one."""
    offsets = [len(pattern) * i // num_segments for i in range(num_segments + 1)]
    return [pattern[start:end] for start, end in zip(offsets, offsets[1:])]


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999), which stores a column of the distance matrix
    as two bit vectors of positive and negative vertical deltas.
    """
    if not pattern:
        return 0
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for char in text:
        match_or_neg = char_masks[char] | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & full_mask
    return min_distance


def bounded_substring_distance(pattern: str, text: str, max_edits: int) -> int | None:
    """Return ``substring_distance``, or None if it exceeds ``max_edits``."""
    if pattern in text:
        return 0
    if (
        sum(segment in text for segment in split_pattern(pattern, 2 * max_edits + 1))
        <= max_edits
    ):
        return None
    distance = substring_distance(pattern, text)
    return distance if distance <= max_edits else None
