"""A sparse matrix of documents by words, in shards.

Each shard holds some whole documents as compressed sparse rows: ``bounds`` says
where a row begins and ends in ``columns`` (numbers of the words it holds) and
``counts`` (how often).  The numbers come from one dictionary of all words, so
columns mean the same in every shard.

A shard first numbers its own words.  Only these lists, one entry per word and
shard, meet the global dictionary, not the words of every document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.groups import map_groups
from marketlens.llm.staging import stage
from marketlens.llm.words import find_words, text_blocks

PARTS = 4096
PART_NUMBERS = 1 << 40
SHARD_BYTES = 4 << 20
"""Text bytes of a shard; a longer text is a shard of its own."""


def sparse_rows(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of texts with ``lengths`` words each, as ``bounds``, ``columns`` and
    ``counts``, and one place among the words where each column occurs."""
    _, places, numbers = np.unique(hashes, return_index=True, return_inverse=True)
    owners = np.repeat(np.arange(len(lengths)), lengths)
    cells, counts = np.unique(owners * max(len(places), 1) + numbers, return_counts=True)
    owners, columns = np.divmod(cells, max(len(places), 1))
    return np.searchsorted(owners, np.arange(len(lengths) + 1)), columns, counts, places


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit integers, compressed: shards pass through a shuffle before they are complete."""
    return pa.compress(numbers.astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * count, codec="zstd", asbytes=True), np.int32)


def _local_shards(keys: list[str]):
    def run(batches):
        shard = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        for batch in batches:
            for block in text_blocks(batch.column("text"), SHARD_BYTES):
                # Words are located in smaller blocks, which take much less memory.
                found, begin = [], 0
                for part in text_blocks(batch.column("text").slice(block.first, len(block))):
                    words = find_words(part)
                    found.append((words.hashes, words.counts, words.starts + begin, words.ends + begin))
                    begin += len(part.data)
                hashes, lengths, starts, ends = (np.concatenate(column) for column in zip(*found))
                del found
                bounds, columns, counts, places = sparse_rows(hashes, lengths)
                raw = block.data.tobytes()
                terms = pa.table({
                    "part": pa.array((hashes[places] % np.uint64(PARTS)).astype(np.int32)),
                    "term": pa.array([raw[a:b] for a, b in zip(starts[places].tolist(), ends[places].tolist())], pa.binary())})
                # The dictionary numbers words by part, then in order: so does the shard.
                order = pc.sort_indices(terms, [("part", "ascending"), ("term", "ascending")]).to_numpy().astype(np.int64)
                terms = terms.take(order).combine_chunks()
                entries = pa.StructArray.from_arrays(
                    [terms["part"].combine_chunks(), terms["term"].combine_chunks().cast(pa.string())], ["part", "term"])
                own = np.empty(len(order), np.int64)
                own[order] = np.arange(len(order))
                columns = own[columns]
                rows = batch.slice(block.first, len(block)).select(keys).to_struct_array()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                     pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), entries),
                     pa.array([bounds.astype(np.int32).tobytes()], pa.binary()),
                     *[pa.array([_packed(x)], pa.binary()) for x in (columns, counts)]],
                    ["shard", "rows", "terms", "bounds", "columns", "counts"])
                shard += 1
                del hashes, lengths, starts, ends, places, columns, counts, terms, entries, own, order
                pa.default_memory_pool().release_unused()

    return run


def _in_order(group: pa.RecordBatch):
    """The dictionary's numbers of one shard's words, ascending, which is the order of its own
    numbers.  They are kept as compressed differences, which take a quarter of the disk."""
    ranks = group.column("ranks")
    firsts = group.column("part").to_numpy().astype(np.int64) * PART_NUMBERS
    numbers = np.sort(np.repeat(firsts, pc.list_value_length(ranks).to_numpy()) + pc.list_flatten(ranks).to_numpy())
    return {"shard": group.column("shard").to_numpy()[:1], "n_terms": np.array([len(numbers)]),
            "numbers": np.array([pa.compress(np.diff(numbers, prepend=0).tobytes(), codec="zstd", asbytes=True)], object)}


def _all_numbers(packed: bytes | None, count: int | None) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(packed, 8 * count, codec="zstd", asbytes=True), np.int64)) if count else np.zeros(0, np.int64)


def _renumbered(batches):
    """Unpack the shards and replace their own word numbers by those of the dictionary."""
    # One shard at a time, so memory does not grow with the shards of a task.
    for batch in (several.slice(place, 1) for several in batches for place in range(several.num_rows)):
        columns, counts, words, distinct = [], [], [], []
        for bounds, own, often, numbers, n_terms in zip(*[batch.column(name).to_pylist() for name in ("bounds", "columns", "counts", "numbers", "n_terms")]):
            bounds = np.frombuffer(bounds, np.int32)
            cells = int(bounds[-1])
            columns.append(_all_numbers(numbers, n_terms)[_unpacked(own, cells)].tobytes())
            often = _unpacked(often, cells)
            counts.append(often.tobytes())
            sums = np.concatenate([[0], np.cumsum(often, dtype=np.int64)])
            words.append(sums[bounds[1:]] - sums[bounds[:-1]])
            distinct.append(np.diff(bounds).astype(np.int64))
        whole = batch.drop_columns(["n_terms", "numbers"])
        for name, values in (("columns", columns), ("counts", counts)):
            whole = whole.set_column(whole.schema.get_field_index(name), name, pa.array(values, pa.binary()))
        for name, values in (("n_words", words), ("n_distinct", distinct)):
            whole = whole.append_column(name, pa.array(values, pa.list_(pa.int64())))
        yield whole


def term_matrix(documents: DataFrame, text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Shards of the matrix, and the dictionary.

    The dictionary has ``term`` and ``number``: words are dealt to ``PARTS`` parts by
    their hash and numbered within each, so no two share a number.  A shard has ``rows`` (the other columns of its documents, in
    order), ``n_words`` and ``n_distinct`` (the sum of each row and its entries that
    aren't zero), and ``bounds``, ``counts`` (32-bit) and ``columns`` (64-bit integers)
    as binary.  A word is a run of characters other than ASCII white space, compared
    as it is.  A null, empty or blank text has an empty row; repeated rows each
    have one.  An empty table has no shards."""
    keys = [name for name in documents.columns if name != text_column]
    renamed = documents.select(*[F.col(f"`{name}`").alias(f"key{place}") for place, name in enumerate(keys)],
                               F.col(text_column).alias("text"))
    kinds = ", ".join(f"key{place}: {renamed.schema[place].dataType.simpleString()}" for place in range(len(keys)))
    fields = [f"key{place}" for place in range(len(keys))]
    local = stage(renamed.mapInArrow(
        _local_shards(fields),
        f"shard long, rows array<struct<{kinds}>>, terms array<struct<part: int, term: string>>, bounds binary, columns binary, counts binary"),
        "word-count-shards")
    terms = local.select("shard", F.explode("terms").alias("entry")).select("shard", "entry.*")
    rank = F.dense_rank().over(Window.partitionBy("part").orderBy("term")) - 1
    ranked = terms.select("shard", "part", "term", rank.alias("rank"))
    dictionary = ranked.select("term", (F.col("part") * F.lit(PART_NUMBERS) + F.col("rank")).alias("number")).distinct()
    # A part's words of one shard travel together.
    ranks = ranked.groupBy("shard", "part").agg(F.collect_list("rank").alias("ranks"))
    numbers = map_groups(ranks, ["shard"], _in_order, "shard long, n_terms long, numbers binary", rows_per_batch=1)
    joined = local.drop("terms").join(numbers, "shard", "left")
    named = F.transform("rows", lambda row: F.struct(*[row[f].alias(name) for f, name in zip(fields, keys)]))
    totals = joined.drop("n_terms", "numbers").select("*", *[F.array().cast("array<long>").alias(name) for name in ("n_words", "n_distinct")]).schema
    shards = joined.mapInArrow(_renumbered, totals).withColumn("rows", named)
    return shards, dictionary


def row_totals(shards: DataFrame) -> DataFrame:
    """Per document of the matrix: its other columns, ``n_words`` and ``n_distinct``."""
    return shards.select(F.explode(F.arrays_zip("rows", "n_words", "n_distinct")).alias("row")).select(
        "row.rows.*", "row.n_words", "row.n_distinct")
