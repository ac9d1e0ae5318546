"""Curation: project cleaned event documents onto the typed curated table.

One ``select`` of VARIANT extractions; no shuffle.  Cleaning drops no key
read here, so curation can read raw or cleaned documents alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.functions.documents import (
    Field,
    first_truthy_text,
    json_or_null,
    text_or_empty,
    to_integer,
    to_number,
    to_timestamp,
    with_doc,
    with_fields,
)

# Curated column -> the document key it is read from.
TEXT_KEYS = {
    "slug": "slug",
    "category": "category",
    "series_slug": "seriesSlug",
    "resolution_source": "resolutionSource",
    "image": "image",
    "icon": "icon",
    "resolution_title": "resolutionTitle",
    "question_type": "questionType",
}
DATE_KEYS = {"start_date": "startDate", "end_date": "endDate", "game_start_datetime": "gameStartDatetime"}
# Numeric columns: document key, Spark type.
NUMBER_KEYS = {
    "volume": ("volume", "decimal(20,2)"),
    "volume_num": ("volumeNum", "decimal(20,4)"),
    "seconds_delay": ("secondsDelay", "int"),
    "seconds_since_start": ("secondsSinceStart", "bigint"),
}

CURATED_COLUMNS = (
    "doc_id", "condition_id", "question_id", "slug", "title", "description", "question", "category",
    "series_slug", "resolution_source", "image", "icon", "resolution_title", "question_type", "outcomes",
    "outcome_prices", "volume", "volume_num", "start_date", "end_date", "game_start_datetime",
    "seconds_delay", "seconds_since_start",
)


# Every document key curation reads.
READ_KEYS = (
    ["conditionId", "condition_id", "questionID", "question_id", "title", "description", "question",
     "outcomes", "outcomePrices"]
    + list(TEXT_KEYS.values())
    + list(DATE_KEYS.values())
    + [key for key, _ in NUMBER_KEYS.values()]
)


def number_column(f: Field, sql_type: str):
    if sql_type.startswith("decimal"):
        precision, places = (int(x) for x in sql_type[8:-1].split(","))
        return to_number(f, precision, places)
    return to_integer(f, sql_type)


def curate_columns() -> list:
    """The 22 curated columns after ``doc_id``, from the field columns that
    ``with_fields(df, READ_KEYS)`` adds."""
    cols = {
        "condition_id": first_truthy_text(Field("conditionId"), Field("condition_id")),
        "question_id": first_truthy_text(Field("questionID"), Field("question_id")),
        "title": text_or_empty(Field("title")),
        "description": text_or_empty(Field("description")),
        "question": text_or_empty(Field("question")),
        "outcomes": json_or_null(Field("outcomes")),
        "outcome_prices": json_or_null(Field("outcomePrices")),
    }
    for name, key in TEXT_KEYS.items():
        cols[name] = Field(key).t
    for name, key in DATE_KEYS.items():
        cols[name] = to_timestamp(Field(key))
    for name, (key, sql_type) in NUMBER_KEYS.items():
        cols[name] = number_column(Field(key), sql_type)
    return [cols[name].alias(name) for name in CURATED_COLUMNS[1:]]


def document_fields(docs: DataFrame, keys=READ_KEYS) -> DataFrame:
    """Parse ``payload`` once and add the field columns for ``keys``."""
    return with_fields(with_doc(docs), keys)


def curate_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated rows from documents ``(doc_id, payload, ...)``.

    ``keep`` names extra input columns to carry along (``seq`` for
    validation and id assignment)."""
    return document_fields(docs).select("doc_id", *curate_columns(), *keep)


def parse_event_dates(docs: DataFrame) -> DataFrame:
    """The three event dates of each document, normalised to timestamps."""
    fields = document_fields(docs, list(DATE_KEYS.values()))
    return fields.select("doc_id", *[to_timestamp(Field(key)).alias(name) for name, key in DATE_KEYS.items()])
