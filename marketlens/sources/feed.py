"""Polling the paginated event feed as a Spark data source.

``format("event_feed")`` fetches ``pages`` pages of ``limit`` events each,
one partition per page, so pages are fetched in parallel by the executors.
Each row is one poll: ``page_id, fetched_at, request_url, http_status,
body``, the shape of the ``feed_pages`` table; turning bodies into events is
``operators.ingest.feed_messages``.

The URL may hold ``{limit}``, ``{offset}`` and ``{page}`` placeholders;
otherwise ``limit`` and ``offset`` are added as query parameters to an
http(s) URL.  Failures do not stop the poll: a page that cannot be fetched
is a row with its HTTP status (or 0) and the error text as body, and is
rejected downstream like any other unusable page.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SCHEMA = "page_id bigint, fetched_at timestamp_ntz, request_url string, http_status int, body string"

# Events per page and pages per poll when not given.
DEFAULT_LIMIT = 100
DEFAULT_PAGES = 1
DEFAULT_TIMEOUT_SECONDS = 30


class PagePartition(InputPartition):
    def __init__(self, page: int, url: str, page_id: int):
        super().__init__(page)
        self.page = page
        self.url = url
        self.page_id = page_id


def page_url(template: str, limit: int, page: int) -> str:
    offset = page * limit
    if any(p in template for p in ("{limit}", "{offset}", "{page}")):
        return template.format(limit=limit, offset=offset, page=page)
    parts = urllib.parse.urlsplit(template)
    if parts.scheme not in ("http", "https"):
        return template
    query = urllib.parse.parse_qsl(parts.query) + [("limit", str(limit)), ("offset", str(offset))]
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.limit = int(options.get("limit", DEFAULT_LIMIT))
        self.pages = int(options.get("pages", DEFAULT_PAGES))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        # Page ids: the poll's start in milliseconds, times 1000, plus the page.
        started = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
        self.base_id = started * 1000

    def partitions(self):
        return [PagePartition(p, page_url(self.url, self.limit, p), self.base_id + p) for p in range(self.pages)]

    def read(self, partition: PagePartition):
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            with urllib.request.urlopen(partition.url, timeout=self.timeout) as response:
                status = getattr(response, "status", None) or 200
                body = response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError) as err:
            status, body = 0, str(err)
        yield (partition.page_id, fetched_at, partition.url, status, body)


class EventFeedDataSource(DataSource):
    """The ``event_feed`` data source: one row per fetched page."""

    @classmethod
    def name(cls) -> str:
        return "event_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options)


def read_feed(spark: SparkSession, url: str, limit: int = DEFAULT_LIMIT, pages: int = DEFAULT_PAGES,
              timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """Poll ``pages`` pages of the feed at ``url``."""
    spark.dataSource.register(EventFeedDataSource)
    return (
        spark.read.format("event_feed")
        .option("url", url).option("limit", limit).option("pages", pages).option("timeout", timeout)
        .load()
    )


def write_page_log(pages: DataFrame, path: str) -> None:
    """Append polled pages to a folder that ``stream_pages`` follows.

    Pages of one call may be read together or apart; those of a later call are read
    later, so each call must hold newer pages than those before."""
    pages.select("page_id", "fetched_at", "request_url", "http_status", "body").write.mode("append").parquet(path)


def stream_pages(spark: SparkSession, path: str) -> DataFrame:
    """Polled pages as a stream, from the earliest on.  A micro-batch takes all that has arrived."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(path)
