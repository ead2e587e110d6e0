"""Split one block of a partition's messages across the consecutive runs of ``catch_up``.

Runs start and end at boundaries: boundary ``i`` precedes message ``i``, and a final one follows the last message.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sentinels: NONE means no limit has been set yet; ALWAYS is a level that ends a run regardless of its limit.
NONE, ALWAYS = -(2**63), 2**63 - 1


class StepFunction(NamedTuple):
    """A step function that maps a block's incoming run limit to its outgoing run limit.

    The first step whose upper bound, ``below``, exceeds the incoming limit applies; step 0 handles ``NONE``.
    If no step applies, the limit is unchanged because the run does not end in this block.
    """

    below: np.ndarray
    exit_limit: np.ndarray
    slope: np.ndarray
    runs_ended: np.ndarray

    def apply(self, limit: int) -> tuple[int, int]:
        """Return the outgoing run limit and the number of runs that end in the block."""
        step = np.searchsorted(self.below, limit, side="right")
        if step == len(self.below):
            return limit, 0
        upper_bound, exit_limit, slope, runs_ended = (
            int(column[step]) for column in self
        )
        return exit_limit - slope * (upper_bound - 1 - limit), runs_ended

    @classmethod
    def merged(
        cls, upper_bounds: np.ndarray, exit_limit: np.ndarray, runs_ended: np.ndarray
    ) -> StepFunction:
        """Merge adjacent steps with identical results, then those whose exit limit increases with the incoming limit.

        The latter get a slope of 1, which collapses a range of consecutive offsets into a single step.
        """
        differs = np.append(
            (exit_limit[:-1] != exit_limit[1:]) | (runs_ended[:-1] != runs_ended[1:]),
            True,
        )
        upper_bounds = upper_bounds[differs]
        exit_limit = exit_limit[differs]
        runs_ended = runs_ended[differs]
        unit_width = np.append(False, np.diff(upper_bounds) == 1)
        merge_next = (
            unit_width[:-1]
            & unit_width[1:]
            & (np.diff(exit_limit) == 1)
            & (runs_ended[:-1] == runs_ended[1:])
        )
        keep_mask = np.append(~merge_next, True)
        slope = np.append(False, merge_next).astype(np.int64)
        return cls(
            upper_bounds[keep_mask],
            exit_limit[keep_mask],
            slope[keep_mask],
            runs_ended[keep_mask],
        )


class Block:
    """A block of messages with ``msg_offset``, ``run_limit``, ``stops_before``, ``stops_after`` and ``weight``."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("msg_offset")
        self.column = columns = {
            name: np.asarray(rows[name].fill_null(NONE)) for name in rows.column_names
        }
        self.size = len(rows)
        # A run in progress ends at the first boundary whose level exceeds its limit.
        self.level = np.maximum(
            np.append(columns["stops_before"], NONE),
            np.append(NONE, columns["stops_after"]),
        )
        limit_indices = np.flatnonzero(columns["run_limit"] != NONE)
        next_limit_index = np.searchsorted(limit_indices, np.arange(self.size + 1))
        self.limit_from = np.append(columns["run_limit"][limit_indices], NONE)[
            next_limit_index
        ]
        self.end_from = _find_next_greater(self.level, self.limit_from)

    def steps(self, limits_increase: bool) -> StepFunction:
        """Build the block's step function over all incoming limits.

        If ``limits_increase`` with the offset, only incoming limits below the block's own are covered.
        """
        is_open = self.end_from > self.size
        last_start = np.where(is_open, np.arange(self.size + 1), self.end_from)
        runs_ended = (~is_open).astype(np.int64)
        while not is_open[last_start].all():
            last_start, runs_ended = (
                last_start[last_start],
                runs_ended + runs_ended[last_start],
            )

        boundaries = np.flatnonzero(
            self.level > np.append(NONE, np.maximum.accumulate(self.level)[:-1])
        )
        if limits_increase:
            boundaries = boundaries[
                : np.searchsorted(self.level[boundaries], self.limit_from[0]) + 1
            ]
        exit_limit = self.limit_from[last_start[np.append(0, boundaries)]]
        return StepFunction.merged(
            np.append(NONE + 1, self.level[boundaries]),
            exit_limit,
            np.append(runs_ended[0], runs_ended[boundaries] + 1),
        )

    def pieces(self, incoming_limit: int, num_prior_runs: int) -> dict:
        """Split the block into per-run segments, returned as a dict of columns with one row per segment."""
        if incoming_limit == NONE:
            incoming_limit = self.limit_from[0]
            boundary = self.end_from[0]
        else:
            boundary = np.searchsorted(
                np.maximum.accumulate(self.level), incoming_limit, side="right"
            )
        boundaries = [0]
        while boundary < self.size:
            boundaries.append(boundary)
            boundary = self.end_from[boundary]
        limits = np.append(incoming_limit, self.limit_from[boundaries[1:]])
        starts = np.array(boundaries)
        ends = np.array([*boundaries[1:], self.size])
        non_empty = np.flatnonzero(starts < ends)
        starts = starts[non_empty]
        ends = ends[non_empty]
        limits = limits[non_empty]
        return {
            "run_no": num_prior_runs + non_empty + 1,
            "run_limit": pa.array(limits, mask=limits == NONE),
            "first_offset": self.column["msg_offset"][starts],
            "last_offset": self.column["msg_offset"][ends - 1],
            "messages": ends - starts,
            "weight": np.add.reduceat(self.column["weight"], starts),
            "forced": self.column["stops_after"][ends - 1] == ALWAYS,
        }


def _find_next_greater(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each index ``i``, return the first later index whose value exceeds ``bounds[i]``, or the length if none does.

    Uses vectorized binary lifting over a sparse table of range maxima, skipping ranges that are within the bound.
    """
    size = len(values)
    maxima = [np.append(values, NONE)]
    for power in range(size.bit_length() - 1):
        maxima.append(
            np.maximum(
                maxima[-1], np.append(maxima[-1][2**power :], np.full(2**power, NONE))
            )
        )
    indices = np.arange(1, size + 1)
    for power in reversed(range(len(maxima))):
        indices = np.minimum(
            indices + 2**power * (maxima[power][indices] <= bounds), size
        )
    return indices
