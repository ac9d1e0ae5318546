"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlens.llm.staging import stored
from marketlens.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is not itself the
    smallest node of its component; ``component`` is that smallest node.

    Each step hangs every node's larger neighbours, then its smaller ones, under
    its smallest neighbour.  The links become stars after a number of steps that
    grows with the logarithm of the longest path.  Every step is a written
    table; minima are aggregated before the shuffle, so a node with very many
    links does not gather them in one task."""
    spark = links.sparkSession
    base = run_dir(spark, "corpus-components")
    state = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    state, seen = _write(state, f"{base}/0")
    step = 0
    while seen[0]:
        step += 1
        both = state.select("node", F.col("low").alias("other")).unionByName(
            state.select(F.col("low").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        above = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("low"))
        least = above.groupBy("node").agg(F.min("low").alias("least"))
        below = above.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        following = below.unionByName(least.select("node", F.col("least").alias("low"))).where("node != low").distinct()
        state, now = _write(following, f"{base}/{step}")
        if now == seen:
            break
        seen = now
    return state.select("node", F.col("low").alias("component"))


def _write(df: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """Write a step's links; returns them with their number and a sum over their hashes."""
    seen = Observation()
    hashes = F.xxhash64("node", "low").cast("decimal(20,0)")
    df.observe(seen, F.count(F.lit(1)).alias("links"), F.coalesce(F.sum(hashes), F.lit(0)).alias("hashes")).write.parquet(path)
    return stored(df.sparkSession, path, df.schema), (seen.get["links"], seen.get["hashes"])
