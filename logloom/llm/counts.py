"""Upper bounds on what two sets share, from the counts of their members in a few cells.

Members are hashed into cells. Two sets can't share more than the sum, over all cells, of
the smaller of their two counts.
"""

from __future__ import annotations

import numpy as np

CELLS = 1024


def cell_counts(hashes: np.ndarray) -> bytes:
    """Counts per cell, one byte each unless a set is so large that a count needs more."""
    counts = np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=CELLS)
    return counts.astype(np.uint8 if counts.max() < 256 else "<u4").tobytes()


def read_counts(points: np.ndarray) -> np.ndarray:
    """One row of counts per point."""
    if all(len(p) == CELLS for p in points):
        return np.frombuffer(b"".join(points), np.uint8).reshape(-1, CELLS)
    return np.stack([np.frombuffer(p, np.uint8 if len(p) == CELLS else "<u4") for p in points]).astype(np.uint32)


def enough(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes together, with so many common members, are similar."""
    return (100 + percent) * shared.astype(np.int64) >= percent * sizes
