"""Links between rows that stand together under a key, without listing all pairs.

Rows arrive sorted by key. Rows of one key are compared at growing distance from
each other, all keys at once, and only links that join two separate groups are
kept. So a key with n rows gives at most n - 1 links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.operators.components import connected_components

CONTRACTED_LINKS = 1 << 20


def whole_groups(batches: Iterator[pa.RecordBatch], min_rows: int = 1) -> Iterator[pa.Table]:
    """Tables of at least ``min_rows`` rows, but for the last, in which no run of equal values in the first column is cut."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held and held[-1].column(0)[-1].as_py() != keys[0]:
            held.append(batch.slice(0, last))
            rows += last
            if rows >= min_rows:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        held.append(batch.slice(last))
        rows += len(batch) - last
    if held:
        yield pa.Table.from_batches(held)


def _root(parent: np.ndarray, x: int) -> int:
    while parent[x] != x:
        x = parent[x]
    return x


def spanning_links(
    keys: np.ndarray,
    close: Callable[[np.ndarray, np.ndarray], np.ndarray],
    confirm: Callable[[int, int], bool] | None = None,
    beyond: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows: a spanning forest of all links between rows with equal keys.

    ``close`` compares two arrays of positions. ``confirm`` is a dearer check of
    one pair, made only for close pairs that are not yet in one group. ``beyond``
    tells which rows need no comparison with the second position or any after it.
    """
    n, step = len(keys), 1
    parent = np.arange(n)
    i = np.flatnonzero(keys[1:] == keys[:-1])
    ends = []
    if confirm is None:
        near = i[close(i, i + 1)]
        joined = np.zeros(n, bool)
        joined[near + 1] = True
        parent = np.maximum.accumulate(np.where(joined, 0, parent))
        ends.append((near, near + 1))
        step = 2
    while len(i):
        i = i[i + step < n]
        i = i[keys[i] == keys[i + step]]
        if beyond:
            i = i[~beyond(i, i + step)]
        near = i[close(i, i + step)]
        more = []
        for x in near[parent[near] != parent[near + step]].tolist():
            a, b = _root(parent, x), _root(parent, x + step)
            if a != b and (confirm is None or confirm(x, x + step)):
                parent[max(a, b)] = min(a, b)
                more.append(x)
        if more:
            ends.append((np.array(more), np.array(more) + step))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        step += 1
    if not ends:
        return parent[:0], parent[:0]
    return tuple(np.concatenate(x) for x in zip(*ends, strict=True))


def contracted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same groups with one link from each node to the smallest node of its group."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    first, second = places[: len(a)], places[len(a) :]
    label = np.arange(len(nodes))
    while len(first):
        low, high = np.minimum(label[first], label[second]), np.maximum(label[first], label[second])
        apart = low != high
        first, second = first[apart], second[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def close_pairs(keys: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all close rows with equal keys, one distance between the rows at a time."""
    i, step = np.flatnonzero(keys[1:] == keys[:-1]), 1
    while len(i):
        near = i[close(i, i + step)]
        if len(near):
            yield near, near + step
        step += 1
        i = i[i + step < len(keys)]
        i = i[keys[i] == keys[i + step]]


def link_groups(links: DataFrame) -> DataFrame:
    """Every ``node`` of the links between longs ``a`` and ``b`` with its ``label``, the smallest node it is linked to.

    Tasks first contract the links that they hold, a bounded number at a time, so
    that few are left to be followed across tasks.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CONTRACTED_LINKS:
                yield stars(held)
                held = []
        if held:
            yield stars(held)

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        found = contracted(table.column(0).to_numpy(), table.column(1).to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["a", "b"])

    return connected_components(links.select("a", "b").mapInArrow(contract, "a long, b long"), "a", "b")
