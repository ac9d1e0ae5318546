"""The feed data source, polling pages served from local files."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from marketlens.operators import ingest
from marketlens.sources.feed import page_url, read_feed


def test_page_urls():
    assert page_url("https://h/e?x=1", 100, 2) == "https://h/e?x=1&limit=100&offset=200"
    assert page_url("file:///p/page{page}.json", 50, 1) == "file:///p/page1.json"


def test_poll_pages_from_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="feed-"))
    # Made-up feed pages: an array of two events and an error object.
    (folder / "page0.json").write_text(json.dumps([{"id": "1", "title": "a"}, {"id": "2", "title": "b"}]))
    (folder / "page1.json").write_text(json.dumps({"error": "rate limited"}))
    pages = read_feed(spark, f"file://{folder}/page{{page}}.json", limit=2, pages=3)
    rows = sorted(pages.collect(), key=lambda r: r.request_url)
    assert [r.http_status for r in rows] == [200, 200, 0]
    assert len({r.page_id for r in rows}) == 3
    events = ingest.feed_messages(pages).collect()
    assert sorted(json.loads(e.value)["id"] for e in events) == ["1", "2"]
    assert ingest.rejected_pages(pages).count() == 2
