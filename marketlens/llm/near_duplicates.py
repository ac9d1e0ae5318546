"""Groups of near-duplicate documents from odd sketches of MinHash samples.

Each document's set of word shingles is sampled by ``SAMPLES`` minimum hashes.
Runs of them name the buckets where similar documents meet.  All samples
are folded into a bitmap that keeps, per position, whether an odd number fell
there: two bitmaps' differing bits count the samples that differ, which
estimates high similarities closely from 128 bytes.  Documents of a bucket
whose estimate comes near the threshold form provisional groups, and within
these the whole shingle sets decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.groups import map_groups, pair_blocks, spanning_links
from marketlens.llm.id_filter import likely_rows, rows_without
from marketlens.llm.staging import stage
from marketlens.llm.words import find_words, mix, shingle_set, text_blocks
from marketlens.operators.skew import skew_join
from marketlens.sources.tables import read_table

SAMPLES = 240
BANDS = 24
BAND_SAMPLES = 5
SKETCH_BITS = 1024
MARGIN = 0.12
"""Five standard deviations of the estimate at a similarity of 0.85."""

BUCKET_ROWS = 4096
GROUP_ROWS = 2048
GROUP_SHINGLES = 4_000_000

_random = np.random.default_rng(7)
_FACTORS = (_random.integers(1, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)[:, None]
_SAMPLE_SALTS = _random.integers(1, 2**63, SAMPLES, dtype=np.uint64)


def sample_minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``SAMPLES`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for begin in range(0, len(short), 512):
        np.minimum(lowest, ((short[begin : begin + 512] ^ _SHIFTS) * _FACTORS).min(axis=1), out=lowest)
    return lowest


def odd_sketch(minima: np.ndarray) -> bytes:
    """One bit per position: whether an odd number of the samples fell there."""
    places = mix(minima.astype(np.uint64) ^ _SAMPLE_SALTS) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def most_differing_bits(similarity: float) -> int:
    """Bits in which two sketches may differ while their estimate is at least ``similarity``."""
    differing = 2 * SAMPLES * (1 - similarity)
    return math.floor(SKETCH_BITS / 2 * (1 - math.exp(-2 * differing / SKETCH_BITS)))


def _signatures(shingle_words: int):
    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            sizes, lows, highs, bands, sketches = [], [], [], [], []
            for block in text_blocks(texts):
                words = find_words(block, fold_case=True)
                for i in range(len(block)):
                    shingles = shingle_set(words.hashes[words.bounds[i] : words.bounds[i + 1]], shingle_words)
                    sizes.append(len(shingles))
                    lows.append(np.add.reduce(shingles))
                    highs.append(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))))
                    if len(shingles):
                        minima = sample_minima(shingles)
                        runs = minima[: BANDS * BAND_SAMPLES].reshape(BANDS, BAND_SAMPLES).astype(np.uint64)
                        key = np.arange(BANDS, dtype=np.uint64)
                        for place in range(BAND_SAMPLES):
                            key = mix(key * np.uint64(31) + runs[:, place])
                        bands.append(key.view(np.int64))
                        sketches.append(odd_sketch(minima))
                    else:
                        bands.append(np.zeros(0, np.int64))
                        sketches.append(b"")
            offsets = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(lows, np.uint64).view(np.int64)),
                    pa.array(np.array(highs, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(offsets, np.concatenate(bands) if bands else np.zeros(0, np.int64)),
                    pa.array(sketches, pa.binary()),
                ],
                ["id", "n_shingles", "low", "high", "bands", "sketch"],
            )

    return run


def _near_sketches(most_bits: int):
    """Links among the documents of one bucket whose sketches are close."""

    def links(group: pa.RecordBatch):
        if group.num_rows < 2:
            return None
        nodes = group.column("id").to_numpy()
        sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint64).reshape(len(nodes), -1)

        def near(item, others):
            return np.bitwise_count(sketches[others] ^ sketches[item]).sum(axis=1) <= most_bits

        left, right = spanning_links(len(nodes), near)
        return {"a": nodes[left], "b": nodes[right]} if len(left) else None

    return links


def _similar_sets(similarity: float, shingle_words: int):
    """Links among the documents of one provisional group, from their whole shingle sets."""
    share = round(similarity * 10_000)

    def links(group: pa.RecordBatch):
        if group.num_rows < 2:
            return None
        nodes = group.column("id").to_numpy()
        sets = []
        for block in text_blocks(group.column("text")):
            words = find_words(block, fold_case=True)
            sets += [shingle_set(words.hashes[words.bounds[i] : words.bounds[i + 1]], shingle_words) for i in range(len(block))]
        sizes = np.array([len(s) for s in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.split(codes, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(distinct), np.int64)
        current = {"others": None, "codes": None, "bounds": None}

        def near(item, others):
            if current["others"] is None or len(current["others"]) != len(others):
                current.update(others=others, codes=np.concatenate([own[i] for i in others]),
                               bounds=np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
            marked[own[item]] = 1
            common = np.add.reduceat(marked[current["codes"]], current["bounds"])
            marked[own[item]] = 0
            return common * 10_000 >= share * (sizes[others] + sizes[item] - common)

        left, right = spanning_links(len(nodes), near)
        return {"a": nodes[left], "b": nodes[right]} if len(left) else None

    return links


def near_duplicates(documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity``.

    A document's set holds its distinct ``shingle_words``-word shingles, with A-Z
    lower-cased; a shorter text is one shingle.  Returns one row per row of
    ``documents``: the id, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept``, true for that document.  A null, empty or blank text has
    no shingles and stays alone.  A row without an id cannot be named by a group:
    its ``component_id`` is null and it is kept.  Rows that repeat an id count as
    one document that has all their links.

    Equal sets are merged first, by an aggregation, so exact copies cost the
    later steps one document.  A bucket or group beyond the block sizes is
    compared by several tasks, pair of blocks by pair of blocks."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stage(
        texts.mapInArrow(_signatures(shingle_words),
                         "id long, n_shingles long, low long, high long, bands array<long>, sketch binary"),
        "signatures")
    full = signed.where("n_shingles > 0 and id is not null")
    same = ["low", "high", "n_shingles"]
    sets = full.groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("rows"))
    sets = stage(sets.where("first != last").drop("last"), "repeated-sets")
    copies = skew_join(full.select("id", *same), sets.drop("rows"), same, "inner", "id", sets.drop("first"), "rows")
    copies = stage(copies.where("id != first").distinct(), "copies")
    # An id may have other texts besides the copy, which stay.
    single = rows_without(full, copies, ["id", "low", "high", "n_shingles"])

    members = single.select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shared = members.join(buckets, "band").join(full.select("id", "sketch"), "id")
    blocks = pair_blocks(shared, F.ceil(F.col("rows") / BUCKET_ROWS), "id")
    likely = map_groups(blocks, ["band", "block_a", "block_b"],
                        _near_sketches(most_differing_bits(similarity - MARGIN)), "a long, b long")
    grouped = connected_components(likely)

    nodes = grouped.unionByName(grouped.select(F.col("component").alias("node"), "component").distinct())
    nodes = stage(nodes.join(single.select(F.col("id").alias("node"), "n_shingles"), "node"), "groups")
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_shingles").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("rows") / GROUP_ROWS, F.col("shingles") / GROUP_SHINGLES))
    placed = pair_blocks(nodes.join(sizes, "component").select(F.col("node").alias("id"), "component", parts.alias("parts")),
                         F.col("parts"), "id")
    similar = map_groups(placed.join(likely_rows(texts, nodes.select(F.col("node").alias("id"))), "id"), ["component", "block_a", "block_b"],
                         _similar_sets(similarity, shingle_words), "a long, b long")
    links = similar.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    found = connected_components(links)
    return (
        signed.select("id", "n_shingles")
        .join(found.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            (F.col("component").isNull()).alias("kept"),
        )
    )


def deduplicated_documents(spark, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at a similarity of 0.85."""
    return near_duplicates(read_table(spark, base_dir, "documents"), similarity=0.85)
