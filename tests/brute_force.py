"""Plain-Python statements of the document rules, used as test oracles.

Each function handles one document at a time with ``json`` and ``decimal``;
the library must give the same answers with Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

MISSING = object()

# Feed-internal keys that cleaning removes.
DROPPED = set(
    "liquidity archived new featured restricted sortBy competitive volume24hr volume1wk volume1mo "
    "volume1yr liquidityAmm LiquidityAmm liquidityClob cyom showAllOutcomes openInterest markets series "
    "tags enableNegRisk negRiskAugmented pendingDeployment deploying requiresTranslation commentsEnabled "
    "subcategory closed active showMarketImages".split()
)
REQUIRED = ("image", "icon", "seriesSlug", "resolutionSource")


def load(text):
    """Parse a JSON document, keeping exact decimals; None when invalid."""
    if text is None:
        return None
    try:
        return json.loads(text, parse_float=Decimal)
    except ValueError:
        return None


def get(doc, key):
    return doc.get(key, MISSING) if isinstance(doc, dict) else MISSING


def falsy(v) -> bool:
    return v is MISSING or not v


def text(v):
    """String as is; other values as JSON (compared by value)."""
    if v is MISSING or v is None:
        return None
    return v


def clean(doc):
    return {k: v for k, v in doc.items() if k not in DROPPED}


def passes_strict(doc) -> bool:
    for key in REQUIRED:
        v = get(doc, key)
        if v is MISSING or v == "":
            return False
        if isinstance(v, list) and "" in v:
            return False
    return True


NUMERIC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def number(v, precision: int, places: int):
    if isinstance(v, bool) or v is MISSING or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str) and NUMERIC.match(v):
        d = Decimal(v.strip())
    else:
        return None
    try:
        q = d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(q) >= Decimal(10) ** (precision - places):
        return None
    return q


def integer(v, bits: int):
    q = number(v, 38, 0)
    if q is None or not (-(2 ** (bits - 1)) <= q < 2 ** (bits - 1)):
        return None
    return int(q)


DATE = re.compile(
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?Z)?"
)
EPOCH = dt.datetime(1970, 1, 1)


def timestamp(v):
    if v is True:
        return EPOCH + dt.timedelta(seconds=1)
    if falsy(v):
        return None
    if isinstance(v, (int, Decimal)):
        secs = Decimal(v)
        if not (Decimal(-62135596800) <= secs < Decimal(253402300800)):
            return None
        micros = int((secs * 1_000_000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        try:
            return EPOCH + dt.timedelta(microseconds=micros)
        except OverflowError:
            return None
    if isinstance(v, str):
        m = DATE.fullmatch(v)
        if not m:
            return None
        y, mo, d, h, mi, s, frac = m.groups()
        try:
            return dt.datetime(
                int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0"))
            )
        except ValueError:
            return None
    return None


def curate(doc_id, doc):
    """The 23 curated columns of one document, as a dict."""
    def g(key):
        return get(doc, key)

    cond = g("conditionId") if not falsy(g("conditionId")) else g("condition_id")
    qid = g("questionID") if not falsy(g("questionID")) else g("question_id")
    row = {
        "doc_id": doc_id,
        "condition_id": text(cond),
        "question_id": text(qid),
        "slug": text(g("slug")),
        "title": "" if g("title") is MISSING else text(g("title")),
        "description": "" if g("description") is MISSING else text(g("description")),
        "question": "" if g("question") is MISSING else text(g("question")),
        "category": text(g("category")),
        "series_slug": text(g("seriesSlug")),
        "resolution_source": text(g("resolutionSource")),
        "image": text(g("image")),
        "icon": text(g("icon")),
        "resolution_title": text(g("resolutionTitle")),
        "question_type": text(g("questionType")),
        "outcomes": None if falsy(g("outcomes")) else ("json", g("outcomes")),
        "outcome_prices": None if falsy(g("outcomePrices")) else ("json", g("outcomePrices")),
        "volume": number(g("volume"), 20, 2),
        "volume_num": number(g("volumeNum"), 20, 4),
        "start_date": timestamp(g("startDate")),
        "end_date": timestamp(g("endDate")),
        "game_start_datetime": timestamp(g("gameStartDatetime")),
        "seconds_delay": integer(g("secondsDelay"), 32),
        "seconds_since_start": integer(g("secondsSinceStart"), 64),
    }
    return row


LENGTHS = {
    "doc_id": 50, "condition_id": 100, "question_id": 100, "slug": 255, "category": 100,
    "series_slug": 255, "resolution_source": 255, "question_type": 50,
}
NUMBER_SOURCES = {"volume": "volume", "volume_num": "volumeNum", "seconds_delay": "secondsDelay",
                  "seconds_since_start": "secondsSinceStart"}


def row_rejects(doc, row):
    out = set()
    if row["title"] is None:
        out.add(("title", "not_null"))
    for col, limit in LENGTHS.items():
        v = row[col]
        if isinstance(v, str) and len(v) > limit:
            out.add((col, "length"))
    for col, key in NUMBER_SOURCES.items():
        if not falsy(get(doc, key)) and row[col] is None:
            out.add((col, "number"))
    return out


def same_value(spark_value, expected) -> bool:
    """Compare a Spark output value with a brute-force one."""
    if isinstance(expected, tuple) and expected and expected[0] == "json":
        return spark_value is not None and load(spark_value) == expected[1]
    if isinstance(expected, str) or expected is None:
        return spark_value == expected
    if isinstance(expected, (bool, int, float, Decimal, list, dict)) and isinstance(spark_value, str):
        return load(spark_value) == expected
    if isinstance(expected, Decimal) and isinstance(spark_value, Decimal):
        return spark_value == expected
    return spark_value == expected
