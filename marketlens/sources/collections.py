"""Document collections and tables as Parquet folders.

Writers never touch the folder a job reads from: a job writes a new folder
and its caller switches readers to it after the write has succeeded, so a
failed run leaves the previous collection intact.  Row counts are taken
with ``DataFrame.observe`` during the write itself, not by a second pass.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class AppendRefused(RuntimeError):
    """Raised when an append would repeat document ids already present."""

    def __init__(self, clashes: int):
        super().__init__(f"append refused: {clashes} document id(s) already present")
        self.clashes = clashes


def write_observed(df: DataFrame, path: str, mode: str, name: str, drop: tuple[str, ...] = (),
                   **metrics: Column) -> dict:
    """Write ``df`` as Parquet to ``path`` and return row count and any extra
    aggregate ``metrics`` observed while writing.  Columns in ``drop`` feed
    the metrics but are not written."""
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *[m.alias(k) for k, m in metrics.items()])
    observed.drop(*drop).write.mode(mode).parquet(path)
    result = dict(obs.get)
    log.info("%s: wrote %s", name, result)
    return result


def replace_collection(df: DataFrame, path: str, name: str = "replace", drop: tuple[str, ...] = (),
                       **metrics: Column) -> dict:
    """Replace the collection at ``path`` with ``df``, also when ``df`` has no
    rows (the collection is then empty)."""
    return write_observed(df, path, "overwrite", name, drop, **metrics)


def append_rows(df: DataFrame, path: str, name: str = "append") -> dict:
    """Append rows as they are; no deduplication."""
    return write_observed(df, path, "append", name)


def key_clashes(incoming: DataFrame, existing: DataFrame, key: str = "doc_id") -> DataFrame:
    """Incoming rows whose key is already present in ``existing``."""
    return incoming.join(existing.select(key).distinct(), key, "left_semi")


def append_checked(incoming: DataFrame, existing: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Append ``incoming`` to the collection at ``path`` unless a key clashes
    with ``existing``; returns the clashing rows (empty when appended).

    Raises ``AppendRefused`` after computing the clashes if there are any;
    nothing is written then."""
    clashes = key_clashes(incoming, existing, key)
    n = clashes.count()
    if n:
        raise AppendRefused(n)
    append_rows(incoming, path, "append_checked")
    return clashes


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The collection at ``path``, or one without rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """A collection exported as JSON lines, one document per line, as
    ``doc_id, seq, payload``.

    ``doc_id`` is the document's ``_id`` (a string, or the ``$oid`` of an
    exported object id), else a hash of the line; ``seq`` follows the order
    of files and lines.  Lines that are not JSON objects are dropped, and
    the ``_id`` key is removed from the payload."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    doc = F.try_parse_json("value")
    key = F.coalesce(
        F.try_variant_get(doc, "$._id['$oid']", "string"),
        F.try_variant_get(doc, "$._id", "string"),
        F.substring(F.sha2("value", 256), 1, 24),
    )
    payload = F.to_json(F.map_filter(doc.try_cast("map<string,variant>"), lambda k, _: k != "_id"))
    return (
        lines.select(key.alias("doc_id"), F.monotonically_increasing_id().alias("seq"), payload.alias("payload"))
        .where(F.col("payload").isNotNull())
    )
