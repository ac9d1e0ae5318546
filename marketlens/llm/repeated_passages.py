"""Passages that repeat across documents, and the texts without them.

Every run of ``window_words`` words has a Rabin-Karp hash.  Spark counts the
hashes; windows that an earlier document holds as well are removed, and
overlapping windows merge into the longest spans.

Few windows of a large corpus repeat, and sending all of them through a shuffle
costs several times the texts.  So each window first names its least part: the
smallest hash among the runs of ``PART_WORDS`` words inside it.  Equal windows
have equal least parts, and neighbouring windows mostly share theirs, so there
is about one for every twenty words.  A window whose least part occurs in a
single document cannot repeat elsewhere; all others are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.id_filter import likely_rows, mark_likely
from marketlens.llm.staging import stage
from marketlens.llm.words import Words, find_words, mix, text_blocks
from marketlens.operators.skew import skew_join
from marketlens.sources.tables import read_table

WINDOW_WORDS = 50
PART_WORDS = 10
COMMON_WINDOWS = 1000
"""Windows counted apart; any that holds more than about a 7,000th of the rows is among them."""

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The Rabin-Karp hash of every run of ``size`` words, from the running sum of
    the words times the powers of an odd base, modulo 2**64."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    powers = np.multiply.accumulate(np.full(len(hashes), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * np.multiply.accumulate(np.full(count, INVERSE, np.uint64)))


def least_of_runs(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values, by doubling the span."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def text_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows that lie within one text of a block: the text's number, the
    window's place in the text, its hash and its least part."""
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    inside = np.flatnonzero(np.arange(len(owner)) + size <= words.bounds[1:][owner])
    if not len(inside):
        return owner[:0], inside, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    part = min(PART_WORDS, size)
    least = least_of_runs(run_hashes(words.hashes, part), size - part + 1)
    owner = owner[inside]
    return owner, inside - words.bounds[owner], run_hashes(words.hashes, size)[inside], least[inside]


def _described(size: int):
    """Per text: its number of words, a hash of all of them and its least parts."""

    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = find_words(block)
                owner, _, _, least = text_windows(words, size)
                changed = np.ones(len(least), bool)
                changed[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
                bounds = np.searchsorted(owner[changed], np.arange(len(block) + 1)).astype(np.int32)
                places = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)
                mixed = mix(words.hashes ^ mix(places.astype(np.uint64)))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("version"), pa.array(words.counts, pa.int64()),
                     pa.array((sums[words.bounds[1:]] - sums[words.bounds[:-1]]).view(np.int64)),
                     pa.ListArray.from_arrays(bounds, least[changed].view(np.int64))],
                    ["id", "version", "n_words", "sequence", "parts"])

    return run


def _shared_windows(size: int):
    """Of texts with the least parts that other documents have too: the windows named by them."""

    def run(batches):
        for batch in batches:
            parts = batch.column("parts")
            for block in text_blocks(batch.column("text")):
                owner, places, hashes, least = text_windows(find_words(block), size)
                bounds = np.searchsorted(owner, np.arange(len(block) + 1))
                rows = batch.slice(block.first, len(block))
                chosen = np.zeros(len(owner), bool)
                for text in range(len(block)):
                    own = slice(bounds[text], bounds[text + 1])
                    shared = parts[block.first + text].values.to_numpy().view(np.uint64)
                    chosen[own] = np.isin(least[own], shared)
                owner = pa.array(owner[chosen])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[chosen].view(np.int64)), rows.column("id").take(owner),
                     rows.column("version").take(owner), pa.array(places[chosen], pa.int32())],
                    ["window", "id", "version", "place"])

    return run


def merge_windows(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words, and those after the last, of the spans that windows at ``places`` cover."""
    places = np.unique(places)
    first = np.ones(len(places), bool)
    first[1:] = places[1:] > places[:-1] + size
    return places[first], places[np.append(first[1:], True)[: len(places)]] + size


def _spans(size: int):
    def run(batches):
        for batch in batches:
            begins, ends = [], []
            for places in batch.column("places"):
                begin, end = merge_windows(places.values.to_numpy(), size)
                begins.append(begin.tolist())
                ends.append(end.tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"), pa.array(begins, pa.list_(pa.int64())),
                 pa.array(ends, pa.list_(pa.int64()))], ["id", "version", "begins", "ends"])

    return run


def _cut(batches):
    """Keep the words outside the spans, joined by one space."""
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, begins, ends in zip(batch.column("text").to_pylist(), batch.column("begins").to_pylist(),
                                      batch.column("ends").to_pylist()):
            words = (text or "").encode().split()
            counts.append(len(words))
            kept = [words[a:b] for a, b in zip([0, *(ends or [])], [*(begins or []), len(words)])]
            removed.append(len(words) - sum(map(len, kept)))
            texts.append(b" ".join([word for part in kept for word in part]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            ["id", "n_words", "n_removed", "text"])


def _versions(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Ids, texts and a hash of each text, which tells rows apart that repeat an id."""
    text = F.col(text_column)
    return documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("version"))


def with_first_holder(windows: DataFrame) -> DataFrame:
    """Add ``first``, the smallest id that holds the same window.

    Windows meet by their hash in one shuffle.  One that fills a large share of the
    rows would gather in one task, so the ``COMMON_WINDOWS`` most frequent ones are
    aggregated first, their few results are sent to all rows, and their rows are
    spread over many tasks."""
    top = windows.agg(F.expr(f"approx_top_k(window, {COMMON_WINDOWS}, {10 * COMMON_WINDOWS})").alias("top"))
    common = top.select(F.explode("top").alias("entry")).select(F.col("entry.item").alias("window"), F.lit(True).alias("common"))
    # All other windows share the null group, which is dropped once the result is stored.
    firsts = stage(
        windows.join(F.broadcast(stage(common, "common-windows")), "window", "left")
        .groupBy(F.when(F.col("common"), F.col("window")).alias("window")).agg(F.min("id").alias("lowest")), "common-first")
    spread = F.when(F.col("lowest").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(COMMON_WINDOWS))).otherwise(0)
    return (
        windows.join(F.broadcast(firsts.where("window is not null")), "window", "left").withColumn("spread", spread)
        .withColumn("first", F.coalesce("lowest", F.min("id").over(Window.partitionBy("window", "spread")))).drop("lowest", "spread"))


def repeated_spans(documents: DataFrame, window_words: int = WINDOW_WORDS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Spans of words that a document with a smaller id holds as well.

    Returns ``id``, ``version`` (the ``xxhash64`` of the text), ``begins`` and
    ``ends`` (word numbers from 0, the end excluded, in order) for each text with
    such a span.  Words are separated by ASCII white space and compared as they
    are.  A text below ``window_words`` words, a null text and a row without an id
    have none, and rows with equal ids do not count as each other's source.

    Windows are told apart by 64-bit hashes: among a billion counted windows the
    chance that two different ones meet is about 3 %.

    Texts with the same words are found first, by a hash of 64 bits and their
    length.  All but the smallest id go whole, so large groups of copies cost the
    later steps one text."""
    texts = _versions(documents, id_column, text_column)
    described = stage(
        texts.where("id is not null").mapInArrow(
            _described(window_words), "id long, version long, n_words long, sequence long, parts array<long>"),
        "described-texts").where(F.col("n_words") >= window_words)
    originals = described.groupBy("sequence", "n_words").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    copied = stage(
        skew_join(described.select("id", "version", "sequence", "n_words"), originals.where("rows > 1").drop("rows"),
                  ["sequence", "n_words"], "inner", "id", originals.drop("first"), "rows")
        .where("id > first").select("id", "version", "n_words").distinct(), "copied-texts")

    parts = described.join(copied, ["id", "version"], "left_anti").select("id", "version", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("rows"))
    shared = stage(shared.where("first < last").select("part", "rows"), "shared-parts")
    suspects = (
        skew_join(parts, shared.select("part"), ["part"], "inner", "id", shared, "rows")
        .groupBy("id", "version").agg(F.collect_set("part").alias("parts")))
    suspects = stage(suspects, "suspected-texts")
    windows = stage(
        likely_rows(texts, suspects).join(suspects, ["id", "version"])
        .mapInArrow(_shared_windows(window_words), "window long, id long, version long, place int"), "shared-windows")
    found = (
        with_first_holder(windows).where("id > first").groupBy("id", "version").agg(F.collect_set("place").alias("places"))
        .mapInArrow(_spans(window_words), "id long, version long, begins array<long>, ends array<long>"))
    whole = copied.select("id", "version", F.array(F.lit(0).cast("long")).alias("begins"), F.array("n_words").alias("ends"))
    return found.unionByName(whole)


def remove_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each document without the passages that a document with a smaller id holds.

    Returns one row per row of ``documents``: the id, ``n_words``, ``n_removed`` and
    ``text``, the words that stay, joined by one space.  See ``repeated_spans`` for
    what counts as repeated; windows are judged on the whole input, not on what is
    left of it.  A null or blank text gives an empty one."""
    spans = stage(repeated_spans(documents, window_words, id_column, text_column), "repeated-spans")
    marked = mark_likely(_versions(documents, id_column, text_column), spans)
    places = [F.lit(None).cast("array<long>").alias(name) for name in ("begins", "ends")]
    return (
        marked.where("likely").join(spans, ["id", "version"], "left").select("id", "text", "begins", "ends")
        .unionByName(marked.where("not likely").select("id", "text", *places))
        .mapInArrow(_cut, "id long, n_words long, n_removed long, text string")
        .withColumnRenamed("id", id_column))


def documents_without_repeats(spark, base_dir: str) -> DataFrame:
    """What stays of every text of ``documents`` once passages of 50 words that an
    earlier document holds are removed, as word counts and a digest."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
