"""Counts of 48-bit keys over all runs of a table, exchanged as sorted blocks.

A run is a group of documents that one task handles at a time.  Each run sends
its distinct keys once, in sorted order and five bytes each, to the task that
counts their range; what comes back to the run is one byte per key.  So a run
learns which of its keys occur elsewhere without any key table on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KEY_BITS = 48
#: Key ranges are this many times fewer than runs.
RUNS_PER_RANGE = 2

SENT = "run int, range int, keys binary, counts binary"


def level(total: int | np.ndarray) -> np.ndarray:
    """A count as one byte: 0 for 1, then eight steps for each doubling."""
    return np.minimum(8 * np.log2(np.maximum(total, 1)), 255).astype(np.uint8)


def ranges(runs: int) -> int:
    return -(-runs // RUNS_PER_RANGE)


def _planes(keys: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each key, all highest bytes first; sorted keys compress well so."""
    return keys.view(np.uint8).reshape(-1, 8)[:, width - 1 :: -1].T.tobytes()


def send(run: int, keys: np.ndarray, counts: np.ndarray, runs: int) -> pa.Table:
    """One row per range for a run's sorted distinct keys, each with a count."""
    parts = ranges(runs)
    bounds = np.searchsorted(keys, [(i << KEY_BITS) // parts for i in range(parts)] + [1 << KEY_BITS])
    used = [i for i in range(parts) if bounds[i] < bounds[i + 1]]
    counts = np.minimum(counts, 65535).astype(np.uint16)
    cut = [slice(bounds[i], bounds[i + 1]) for i in used]
    return pa.table({
        "run": pa.array([run] * len(used), pa.int32()),
        "range": pa.array(used, pa.int32()),
        "keys": pa.array([_planes(keys[c], 6) for c in cut], pa.binary()),
        "counts": pa.array([counts[c].tobytes() for c in cut], pa.binary()),
    })


def _count(table: pa.Table) -> pa.Table:
    keys = []
    for planes in table["keys"].to_pylist():
        block = np.frombuffer(planes, np.uint8).reshape(6, -1)
        wide = np.zeros((block.shape[1], 8), np.uint8)
        wide[:, :6] = block[::-1].T
        keys.append(wide.view(np.uint64).ravel())
    counts = [np.frombuffer(c, np.uint16) for c in table["counts"].to_pylist()]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    levels = level(np.bincount(at, weights=np.concatenate(counts)))[at]
    ends = np.cumsum([len(k) for k in keys])
    levels = pa.array([part.tobytes() for part in np.split(levels, ends[:-1])], pa.binary())
    return pa.table({"run": table["run"], "range": table["range"], "levels": levels})


def levels(sent: DataFrame) -> DataFrame:
    """(run, range, levels): for the rows of ``send``, the level of each key's total count."""
    return sent.groupBy("range").applyInArrow(_count, "run int, range int, levels binary")


def received(table: pa.Table) -> np.ndarray:
    """The levels of a run's sorted distinct keys, from the rows of ``levels`` for that run."""
    rows = table.sort_by("range")["levels"].to_pylist()
    return np.frombuffer(b"".join(rows), np.uint8)
