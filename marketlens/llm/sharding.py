"""Shards of near-equal size by vector bin packing.

Rows with equal texts form a group.  Each group has a vector of bytes, tokens
and rows, and goes to the shard whose remaining capacity has the largest dot
product with it.  Placing happens one by one, so it works on a bounded number of
units: each of the largest groups is a unit, and all others are gathered into a
fixed number of units by the hash of their text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import stage
from marketlens.sources.tables import read_table

ROW_BYTES = 16
"""What a row takes besides its text."""

UNITS = 16_384
"""Units that small groups are gathered into, and the bound on single ones."""


LEAST_LAG = 0.001
"""Part of a shard's share of bytes by which shards may always differ."""


def place_units(units: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``units`` (bytes, tokens, rows), largest units first.

    Shards that lag behind the emptiest in bytes by no more than the unit's own
    bytes are open to it, and the largest dot product decides among them.  Units
    shrink, so the shards end near equal in bytes even if one text fills many rows."""
    shares = units / np.maximum(units.sum(axis=0), 1)
    residual = np.full((shards, units.shape[1]), 1 / shards)
    chosen = np.zeros(len(units), np.int64)
    for unit in np.argsort(-units[:, 0], kind="stable"):
        is_open = residual[:, 0] >= residual[:, 0].max() - max(shares[unit, 0], LEAST_LAG / shards)
        chosen[unit] = np.argmax(np.where(is_open, residual @ shares[unit], -np.inf))
        residual[chosen[unit]] -= shares[unit]
    return chosen


def assign_shards(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deal all rows to ``shards`` shards of near-equal bytes.

    Returns per row: the id, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``;
    a null text has none), ``text_crc32``, ``tokens`` (white-space gaps and one),
    ``shard`` and ``slot`` (gapless from 0 in the shard).  Equal texts share a
    shard, unless they hold more than one shard's share of the bytes; such a group
    is split into as many parts as it fills.  Null and empty texts are equal.
    Repeated rows and rows without an id are dealt like any other."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stage(documents.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).cast("long").alias("tokens"),
        F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    ), "sizes")
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return _named(rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}), id_column)

    # At most UNITS / 2 groups can each hold over 4 / UNITS of the bytes or of the rows.
    most_bytes, most_rows = max(1, 4 * total["bytes"] // UNITS), max(1, 4 * total["rows"] // UNITS)
    share = total["bytes"] / shards
    single = rows.groupBy("text_hash", "text_crc32").agg(*sums).where((F.col("bytes") > most_bytes) | (F.col("rows") > most_rows)).select(
        "text_hash", "text_crc32",
        F.ceil(F.col("bytes") / share).alias("parts"),
        F.ceil(F.col("rows") / most_rows).alias("chunks"))
    dealt = rows.join(F.broadcast(single), ["text_hash", "text_crc32"], "left").withColumns({
        "unit": F.when(F.col("parts").isNull(), F.pmod("text_hash", F.lit(UNITS)))
        .otherwise(F.xxhash64("text_hash", "text_crc32", F.pmod(F.xxhash64("row"), "parts"))),
        "chunk": F.coalesce(F.pmod(F.xxhash64("row", F.lit("chunk")), "chunks"), F.lit(0).cast("long")),
    })
    chunks = dealt.groupBy("unit", "chunk").agg(*sums).orderBy("unit", "chunk").toPandas()
    names, of_chunk = np.unique(chunks["unit"].to_numpy(), return_inverse=True)
    units = np.stack([np.bincount(of_chunk, chunks[column], len(names)) for column in ("bytes", "tokens", "rows")], axis=1)
    chunks["shard"] = place_units(units, shards)[of_chunk]
    chunks["first_slot"] = chunks.groupby("shard")["rows"].cumsum() - chunks["rows"]
    places = rows.sparkSession.createDataFrame(
        chunks[["unit", "chunk", "shard", "first_slot"]], "unit long, chunk long, shard int, first_slot long")
    in_chunk = F.row_number().over(Window.partitionBy("unit", "chunk").orderBy("id", "row")) - 1
    return _named(
        dealt.withColumn("place", in_chunk).join(F.broadcast(places), ["unit", "chunk"])
        .withColumn("slot", F.col("first_slot") + F.col("place")),
        id_column)


def _named(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(F.col("id").alias(id_column), "size", "text_crc32", "tokens", "shard", "slot")


def sharded_documents(spark, base_dir: str) -> DataFrame:
    """The whole ``documents`` table in 40 shards of near-equal bytes.

    ``law`` names what the shards keep equal; ``grown_shard`` is null, since a new
    number of shards deals the rows anew."""
    dealt = assign_shards(read_table(spark, base_dir, "documents"), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "tokens")
