"""Helpers for partitions numbered consecutively from 1, such as streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable


def serial(number: int) -> str:
    """Format a sequence number as a zero-padded partition value that sorts in numeric order."""
    return f"{number:010d}"


def find_last_sequence_number(
    exists: Callable[[int], bool], last_known: int = 0
) -> int:
    """Return the highest existing sequence number, or 0, without listing the whole sequence.

    Uses exponential search from ``last_known``, a number known to exist. A running job needs only one
    or two existence checks regardless of sequence length, and a cold start needs a few dozen.
    """
    step = 1
    while exists(last_known + step):
        last_known, step = last_known + step, 2 * step
    while step := step // 2:
        if exists(last_known + step):
            last_known += step
    return last_known
