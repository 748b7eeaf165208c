"""The float32 fold over sorted rows, run inside Python workers.

This module imports only numpy and pandas and is shipped to executors by
value with the function that uses it, so executors need no copy of the
package installed.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def segmented_fold(values: np.ndarray, starts: np.ndarray, first_initial, initial, step) -> np.ndarray:
    """Fold consecutive segments of ``values`` in order with ``step``.

    ``starts`` are the first indices of the segments (``starts[0] == 0``).
    The first segment starts from ``first_initial``, the others from
    ``initial``.  ``step(acc, x)`` works on numpy arrays element-wise; it is
    applied position by position across all segments at once, so each
    segment still sees its values strictly in order.
    """
    n = len(values)
    seg = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    pos = np.arange(n) - starts[seg]
    acc = np.full(len(starts), initial, dtype=values.dtype)
    acc[0] = first_initial
    order = np.argsort(pos, kind="stable")
    bounds = np.searchsorted(pos[order], np.arange(pos.max() + 2))
    for k in range(len(bounds) - 1):
        rows = order[bounds[k] : bounds[k + 1]]
        acc[seg[rows]] = step(acc[seg[rows]], values[rows])
    return acc


def float32_add(acc: np.ndarray, x: np.ndarray) -> np.ndarray:
    """One IEEE single-precision addition per element (round to nearest even)."""
    return (acc.astype(np.float32) + x.astype(np.float32)).astype(np.float32)


def segmented_float32_sums(values: np.ndarray, starts: np.ndarray, initial: np.float32) -> np.ndarray:
    """Sequential float32 sums of segments; the first continues from ``initial``."""
    return segmented_fold(values.astype(np.float32), starts, np.float32(initial), np.float32(0), float32_add)


def fold_sorted_batches(batches, initial=np.float32(0), step=float32_add, dtype=np.float32):
    """Fold sorted (key, window_start, ...) Arrow batches into one total per
    group with ``step``, starting from ``initial``; a group may span batches."""
    open_group = None  # (key, window_start, window_end, total)
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf["key"].to_numpy(dtype=object)
        starts_ts = pdf["window_start"].to_numpy()
        values = pdf["business_value"].to_numpy(dtype=dtype)
        boundary = np.ones(len(pdf), dtype=bool)
        boundary[1:] = (keys[1:] != keys[:-1]) | (starts_ts[1:] != starts_ts[:-1])
        continues = open_group is not None and keys[0] == open_group[0] and starts_ts[0] == open_group[1]
        seg_starts = np.flatnonzero(boundary)
        first = open_group[3] if continues else initial
        if open_group is not None and not continues:
            yield _one_row(open_group, dtype)
        sums = segmented_fold(values, seg_starts, first, initial, step)
        ends = pdf["window_end"].to_numpy()
        done = pd.DataFrame(
            {
                "key": keys[seg_starts[:-1]],
                "window_start": starts_ts[seg_starts[:-1]],
                "window_end": ends[seg_starts[:-1]],
                "total_value": sums[:-1],
            }
        )
        if len(done):
            yield done
        last = seg_starts[-1]
        open_group = (keys[last], starts_ts[last], ends[last], sums[-1])
    if open_group is not None:
        yield _one_row(open_group, dtype)


def _one_row(group, dtype) -> pd.DataFrame:
    key, start, end, total = group
    return pd.DataFrame(
        {
            "key": [key],
            "window_start": [start],
            "window_end": [end],
            "total_value": np.array([total], dtype=dtype),
        }
    )
