"""Runs of equal keys in Arrow batches of key-ordered rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def run_starts(ids: pa.Array, previous: tuple[bool, int] | None) -> np.ndarray:
    """Row indices of a batch where a new run starts (a key unlike the row before).

    NULL keys form a run of their own. ``previous`` is ``(valid, key)`` of
    the row before the batch, or None when the batch starts a partition.
    """
    valid = ~ids.is_null().to_numpy(zero_copy_only=False)
    keys = ids.fill_null(0).to_numpy(zero_copy_only=False)
    if previous is None:
        before_valid, before_keys = np.r_[~valid[:1], valid[:-1]], np.r_[keys[:1], keys[:-1]]
    else:
        before_valid, before_keys = np.r_[previous[0], valid[:-1]], np.r_[previous[1], keys[:-1]]
    change = (valid != before_valid) | (valid & before_valid & (keys != before_keys))
    return np.flatnonzero(change)


def last_key(ids: pa.Array) -> tuple[bool, int]:
    """``(valid, key)`` of a batch's last row, for the next batch's ``run_starts``."""
    value = ids[len(ids) - 1].as_py()
    return (value is not None, value if value is not None else 0)
