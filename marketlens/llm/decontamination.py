"""Benchmark passages in documents, found by SimHash fingerprints of windows.

A window is as long as the benchmark item it is held against.  Windows begin
where a document shares a five-word shingle with an item, which every passage
of the wanted similarity does.  Fingerprints that differ in at most ``RADIUS`` bits
differ in at most ``BLOCK_RADIUS`` in one of ``BLOCKS`` blocks.  Each item is therefore
listed under all such neighbours of its blocks, where windows look up their own, and
the whole shingles of the pairs found are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import stage
from marketlens.sources.tables import read_table

SHINGLE_WORDS = 5
BLOCKS = 6
BLOCK_BORDERS = [64 * block // BLOCKS for block in range(BLOCKS + 1)]
BLOCK_RADIUS = 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
"""With one bit more, every block could differ in more than ``BLOCK_RADIUS``."""

BROADCAST_SHINGLES = 1_000_000
"""Benchmark shingles up to this number, 24 MB, are sent to every executor."""


def text_words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased; punctuation and symbols separate them."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(words: Column) -> Column:
    """Hashes of all runs of ``SHINGLE_WORDS`` words in order; a shorter text is one run."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
                       lambda i: F.xxhash64(*[F.get(words, i + place) for place in range(SHINGLE_WORDS)]))
    return F.when(F.size(words) >= SHINGLE_WORDS, runs).when(F.size(words) > 0, F.array(F.xxhash64(F.concat_ws(" ", words)))) \
        .otherwise(F.array().cast("array<long>"))


def simhash(words: Column) -> Column:
    """64 bits, each the majority among the words' hashes; a repeated word counts each time."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    votes = lambda bit: F.aggregate(hashes, F.lit(0), lambda total, one: total + F.getbit(one, bit).cast("int"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)),
                       lambda bit: F.when(2 * votes(bit) > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda total, bit: total.bitwiseOR(bit))


def bit_block(fingerprint: Column, block: int) -> Column:
    """The value of one block of a fingerprint."""
    first, end = BLOCK_BORDERS[block : block + 2]
    return F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << end - first) - 1))


def block_values(fingerprint: Column) -> Column:
    """Each block's number and value."""
    return F.array(*[F.struct(F.lit(block).alias("block"), bit_block(fingerprint, block).alias("bits")) for block in range(BLOCKS)])


def neighbour_values(fingerprint: Column) -> Column:
    """Each block's number with every value at most ``BLOCK_RADIUS`` bits from its own."""
    listed = []
    for block in range(BLOCKS):
        width = BLOCK_BORDERS[block + 1] - BLOCK_BORDERS[block]
        changes = F.array(*[F.lit(value).cast("long") for value in range(1 << width) if value.bit_count() <= BLOCK_RADIUS])
        listed.append(F.transform(changes, lambda change: F.struct(
            F.lit(block).alias("block"), bit_block(fingerprint, block).bitwiseXOR(change).alias("bits"))))
    return F.concat(*listed)


def first_near_block(apart: Column) -> Column:
    """The first block in which two fingerprints meet, from the bits in which they differ."""
    return F.coalesce(*[F.when(F.bit_count(bit_block(apart, block)) <= BLOCK_RADIUS, F.lit(block)) for block in range(BLOCKS)])


def weighted_similarity(one: Column, other: Column) -> Column:
    """Shared over joint shingles, each weighted by how often it occurs."""
    times = lambda where, value: F.size(F.filter(where, lambda x: x == value))
    distinct = F.array_union(one, other)
    total = lambda pick: F.aggregate(distinct, F.lit(0), lambda so_far, value: so_far + pick(times(one, value), times(other, value)))
    return total(F.least) / total(F.greatest)


def find_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Benchmark items that documents contain: the document's id, the item's id and the
    highest ``similarity`` of a window to the item, one row per pair.

    Windows cover whole documents.  Null, empty and wordless texts contain nothing
    and are contained nowhere.  Rows without an id are not reported; rows that
    repeat an id count as one document."""
    items = stage(
        benchmark.select(F.col(item_column).alias("item"), text_words(F.col(item_text_column)).alias("words")).where("size(words) > 0")
        .select("item", F.size("words").alias("length"), shingles(F.col("words")).alias("item_shingles"), simhash(F.col("words")).alias("item_print")),
        "benchmark")
    wanted = items.select("length", F.posexplode("item_shingles").alias("place", "shingle")).distinct()
    if wanted.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)

    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.select("id", text_words(F.col("text")).alias("words")).select("id", F.posexplode(shingles(F.col("words"))).alias("position", "shingle"))
    begins = found.join(wanted, "shingle").select(
        "id", F.struct(F.greatest(F.col("position") - F.col("place"), F.lit(0)).alias("begin"), "length").alias("window"))
    # A document has no more windows than its words times the items that share them.
    windows = stage(begins.groupBy("id").agg(F.collect_set("window").alias("windows")), "windows")

    cut = texts.join(windows, "id").select("id", "windows", text_words(F.col("text")).alias("words")).select(
        "id", F.explode(F.transform("windows", lambda one: F.struct(
            one["length"].alias("length"), F.slice("words", one["begin"] + 1, one["length"]).alias("words")))).alias("window"))
    cut = cut.select("id", "window.length", "window.words").distinct()
    printed = cut.select("id", "length", shingles(F.col("words")).alias("window_shingles"), simhash(F.col("words")).alias("window_print"))

    # An item is listed hundreds of times, so its shingles are fetched after the search.
    listed = items.select("item", "length", "item_print", F.inline(neighbour_values(F.col("item_print")))).distinct()
    near = (
        printed.select("*", F.inline(block_values(F.col("window_print"))))
        .join(listed, ["length", "block", "bits"])
        .withColumn("apart", F.col("window_print").bitwiseXOR(F.col("item_print")))
        .where((F.bit_count("apart") <= RADIUS) & (F.col("block") == first_near_block(F.col("apart"))))
    )
    whole = items.select(F.col("item").alias("_item"), F.col("item_print").alias("_print"), "item_shingles")
    both = near.join(whole, (F.col("item_print") == F.col("_print")) & F.col("item").eqNullSafe(F.col("_item")))
    alike = both.withColumn("similarity", weighted_similarity(F.col("window_shingles"), F.col("item_shingles"))).where(F.col("similarity") >= similarity)
    return alike.groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column)).agg(F.max("similarity").alias("similarity"))


def benchmark_passages(spark, base_dir: str) -> DataFrame:
    """Passages of the whole ``benchmark`` table in the whole ``documents`` table."""
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
