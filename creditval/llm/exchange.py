"""Shuffling long arrays of hashes as packed columns instead of a row for each.

A task packs what it has for one part of the shuffle into one row of binary columns:
``owners`` with the ``counts`` of their values, and the values themselves.  A shuffle of
billions of hashes then moves little more than the hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from creditval.llm.bytetext import release_memory


def parted(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, and the indices of its elements in their order."""
    order = np.argsort(part.astype(np.uint16) if len(part) and part.max() < 65536 else part, kind="stable")
    ends = np.flatnonzero(np.diff(part[order])) + 1
    if len(part):
        for a, b in zip([0, *ends.tolist()], [*ends.tolist(), len(part)], strict=True):
            yield int(part[order[a]]), order[a:b]


def packed(part: np.ndarray, owner: np.ndarray, owners: dict[str, np.ndarray], values: dict[str, np.ndarray]) -> pa.RecordBatch | None:
    """A row for each part.  ``owner``: of each value, the index of its owner, ascending; ``owners`` and ``values``: columns of these."""
    rows: dict[str, list] = {"part": [], "counts": [], **{n: [] for n in (*owners, *values)}}
    for p, at in parted(part):
        own = owner[at]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        rows["part"].append(p)
        rows["counts"].append(np.diff(np.append(first, len(own))).astype(np.uint32).tobytes())
        for n, x in owners.items():
            rows[n].append(x[own[first]].tobytes())
        for n, x in values.items():
            rows[n].append(x[at].tobytes())
    if not rows["part"]:
        return None
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if n == "part" else pa.binary()) for n, x in rows.items()], list(rows))


def schema(*columns: str) -> str:
    return ", ".join(["part int", "counts binary", *(f"{c} binary" for c in columns)])


def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """A packed column of all rows as one array."""
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in table[name]] or [np.zeros(0, kind)])


def frugal(run: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``run`` for the groups of ``applyInArrow``, giving back after each group the memory it took."""
    def one(table: pa.Table) -> pa.Table:
        out = run(table)
        release_memory()
        return out

    return one
