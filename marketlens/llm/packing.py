"""Packing of tokenised documents into training sequences of a fixed length.

Bin packing looks only at lengths, and there are no more different lengths than
a sequence has tokens.  So the plan is made from the number of pieces per
length: large pieces (over a third of a sequence) are matched, at most two to a
sequence, and smaller ones go where they leave the smallest gap.  The plan says
which ranks of each length go where; the pieces then find their own places, in
parallel and without moving.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import stage
from marketlens.llm.tokens import subword_encoder
from marketlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

PIECES = "id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"


@dataclass
class Bins:
    """``count`` sequences filled alike: ``content`` lists (length, pieces of it)."""

    count: int
    gap: int
    content: list[tuple[int, int]] = field(default_factory=list)

    def fill(self, length: int, pieces: int, count: int) -> Bins:
        """Take ``count`` of these bins and put ``pieces`` more pieces into each."""
        self.count -= count
        return Bins(count, self.gap - length * pieces, [*self.content, (length, pieces)])


def plan_sequences(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Bins]:
    """Fill sequences with ``lengths[n]`` pieces of each length n.

    Large pieces are matched greedily, each with the largest partner that still
    fits.  Smaller ones follow in descending length, best fit."""
    left = {length: count for length, count in sorted(lengths.items(), reverse=True) if count > 0}
    by_gap: dict[int, list[Bins]] = {}

    def keep(bins: Bins) -> None:
        if bins.count:
            by_gap.setdefault(bins.gap, []).append(bins)

    large = [length for length in left if 3 * length > capacity]
    for length in large:
        while left[length]:
            partner = next((other for other in large if other <= min(length, capacity - length) and left[other]
                            and (other != length or left[length] > 1)), None)
            if partner is None:
                keep(Bins(left[length], capacity - length, [(length, 1)]))
                left[length] = 0
            elif partner == length:
                keep(Bins(left[length] // 2, capacity - 2 * length, [(length, 2)]))
                left[length] %= 2
            else:
                pairs = min(left[length], left[partner])
                keep(Bins(pairs, capacity - length - partner, [(length, 1), (partner, 1)]))
                left[length] -= pairs
                left[partner] -= pairs
    for length in left:
        rest = left[length]
        while rest:
            gap = min((g for g, some in by_gap.items() if g >= length and some), default=None)
            bins = by_gap[gap].pop() if gap is not None else Bins(rest, capacity)
            each = min(bins.gap // length, rest)
            filled = bins.fill(length, each, min(bins.count, rest // each))
            rest -= filled.count * each
            keep(filled)
            if gap is not None:
                keep(bins)
    return [bins for some in by_gap.values() for bins in some]


def places_by_length(plan: list[Bins]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: first rank of each run of pieces, its first sequence, pieces
    per sequence and the place in the sequence where they begin."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for bins in plan:
        offset = 0
        for length, pieces in bins.content:
            first = used.get(length, 0)
            runs.setdefault(length, []).append((first, sequence, pieces, offset))
            used[length] = first + pieces * bins.count
            offset += length * pieces
        sequence += bins.count
    return {length: tuple(np.array(column, np.int64) for column in zip(*rows)) for length, rows in runs.items()}


def _cut_documents(tokenizer_file: str | None, capacity: int):
    def run(batches):
        encoder = subword_encoder(tokenizer_file)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            documents = batch.column(0).to_pylist()
            rows = []
            for document, ids in zip(documents, encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint16(END_OF_DOCUMENT)).astype("<u4")
                begin = 0
                end = len(ids) % capacity or capacity
                piece = 0
                while begin < len(ids):
                    length = end - begin
                    rows.append((document, piece, begin, length, zlib.crc32(ids[begin:end].tobytes()), task, int(seen[length])))
                    seen[length] += 1
                    begin, end, piece = end, end + capacity, piece + 1
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                             ["id", "piece", "start", "length", "ids_crc32", "task", "task_rank"])

    return run


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its subword ids and one ``END_OF_DOCUMENT``; a null or empty text
    is that one token.  Documents over ``capacity`` are cut into whole sequences,
    after a first piece that holds the rest.  Returns per piece: the id, ``piece``,
    ``start`` (tokens before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence.  Each input row is packed once, also when rows or
    ids repeat or the id is null."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = stage(texts.mapInArrow(_cut_documents(tokenizer_file, capacity), PIECES), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("rows"))
    totals = {row["length"]: row["rows"] for row in counts.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    places = places_by_length(plan_sequences(totals, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "task", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_rank"))

    def place(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("rank").to_numpy()
            sequences, offsets = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if not len(rows):
                    continue
                firsts, sequence, pieces_each, begins = places[int(lengths[rows[0]])]
                run = np.searchsorted(firsts, ranks[rows], side="right") - 1
                within = ranks[rows] - firsts[run]
                sequences[rows] = sequence[run] + within // pieces_each[run]
                offsets[rows] = begins[run] + within % pieces_each[run] * lengths[rows]
            kept = batch.select(["id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequences), pa.array(offsets)],
                                             [*kept.schema.names, "sequence_id", "offset"])

    ranked = pieces.join(first, ["length", "task"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("first_rank") + F.col("task_rank")).alias("rank"))
    placed = ranked.mapInArrow(place, "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_column)


def packed_documents(spark, base_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
