"""Groups of rows as Arrow tables, streamed through one Python function.

``applyInPandas`` starts a conversion per group; most groups here hold two or
three rows.  ``map_groups`` shuffles and sorts the rows by their group and cuts
each arriving batch at the group borders, so small groups cost microseconds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per run of equal non-null integer ``keys``."""
    pending: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for column in columns:
            changed |= column[1:] != column[:-1]
        borders = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        if pending and tuple(column[0] for column in columns) != last:
            yield _joined(pending)
            pending = []
        for begin, end in zip(borders[:-2], borders[1:-1]):
            pending.append(batch.slice(begin, end - begin))
            yield _joined(pending)
            pending = []
        pending.append(batch.slice(borders[-2]))
        last = tuple(column[-1] for column in columns)
    if pending:
        yield _joined(pending)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.RecordBatch], dict[str, np.ndarray] | None],
               schema: str, rows_per_batch: int = 50_000) -> DataFrame:
    """Apply ``function`` to every group of equal integer ``keys``.

    The caller bounds the groups (see ``pair_blocks``).  ``function`` returns
    columns as arrays, or None for a group without output."""

    def run(batches):
        waiting: list[dict[str, np.ndarray]] = []
        rows = 0
        for group in cut_groups(batches, keys):
            found = function(group)
            if found is None:
                continue
            waiting.append(found)
            rows += len(next(iter(found.values())))
            if rows >= rows_per_batch:
                yield _stacked(waiting)
                waiting, rows = [], 0
        if waiting:
            yield _stacked(waiting)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _stacked(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: np.concatenate([part[name] for part in parts]) for name in parts[0]})


def pair_blocks(df: DataFrame, parts, member: str) -> DataFrame:
    """Deal each group's rows to ``parts`` parts and copy every row to each pair of
    parts it belongs to, as columns ``block_a`` and ``block_b``.

    Every two rows of a group meet in one pair at least, so a group too large
    for one task is compared whole by tasks of bounded size.  Groups with one
    part, which are nearly all, are not copied."""
    part = F.pmod(F.xxhash64(F.col(member)), parts)
    dealt = df.withColumn("_part", part).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.select(
        *df.columns,
        F.least("_part", "_other").alias("block_a"),
        F.greatest("_part", "_other").alias("block_b"),
    )


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the items 0 to ``count`` - 1 exactly as all near pairs would.

    ``near(item, others)`` tells which others are near the item.  Items that are
    connected already are not compared again, so a group of copies costs about
    one comparison per item rather than one per pair."""
    rest = np.arange(count)
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []
    waiting: list[int] = []
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
            continue
        item = waiting.pop()
        hit = near(item, rest)
        if hit.any():
            found = rest[hit]
            left.append(np.full(len(found), item))
            right.append(found)
            waiting.extend(found.tolist())
            rest = rest[~hit]
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)
