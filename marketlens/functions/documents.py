"""Expressions over JSON documents held as Spark ``VARIANT`` values.

Event documents carry no schema: any key may be missing, ``null``, empty or
of another type, and the loaders tell these cases apart.  ``VARIANT`` keeps
all of them: ``try_variant_get(doc, path, 'variant')`` is SQL NULL for a
missing key and a variant ``null`` for an explicit one.  A document that
repeats a key keeps the last value when the session allows duplicate keys
(see ``marketlens.session.prepare``).

"Falsy" follows the loaders' Python rules: missing, ``null``, ``false``,
``0``, ``""``, ``[]`` and ``{}``.  The strings ``"0"`` and ``"[]"`` are
truthy.

Extraction is staged so that generated code stays small: ``with_fields``
adds, per key, the value (``_v_<key>``), then its JSON kind (``_k_<key>``)
and text (``_t_<key>``) as columns of their own, and the rules below read
those columns through a ``Field``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import col_of


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL for text that is not valid JSON."""
    return F.try_parse_json(col_of(text))


def parse_whole(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL also where other text follows the value.

    The parser stops after the first value, so the text is parsed as the one
    element of an array, which must close behind it."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit("]"))).try_cast("array<variant>")
    return F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0)))


def with_doc(df: DataFrame, column: str = "payload", name: str = "_doc") -> DataFrame:
    """Add the parsed document of ``column`` as ``name``, parsed exactly once.

    The value comes out of a one-element ``explode`` (a ``Generate`` node).
    The optimizer does not push predicates on a generator's output below it,
    so a later filter on anything derived from the document (a condition id
    that is not NULL, the strict cleaning test) reuses this parse instead of
    parsing again inside the scan."""
    return df.select("*", F.explode(F.array(parse(column))).alias(name))


def field(doc: Column | str, key: str) -> Column:
    """The top-level value under ``key`` as VARIANT; SQL NULL when absent."""
    quoted = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(col_of(doc), f"$['{quoted}']", "variant")


def kind(value: Column) -> Column:
    """The JSON kind of a VARIANT: null, boolean, number, string, array or
    object; SQL NULL for a missing value."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), "null")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "STRING", "string")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .when(t.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), "number")
        .otherwise("other")
    )


def as_text(value: Column) -> Column:
    """A string as it is; any other value as its JSON text; NULL for a
    missing or null value."""
    return F.try_variant_get(value, "$", "string")


@dataclass(frozen=True)
class Field:
    """Column references to one extracted key: value, kind and text."""

    key: str

    @property
    def v(self) -> Column:
        return F.col(f"_v_{self.key}")

    @property
    def k(self) -> Column:
        return F.col(f"_k_{self.key}")

    @property
    def t(self) -> Column:
        return F.col(f"_t_{self.key}")


def with_fields(df: DataFrame, keys, doc: str = "_doc") -> DataFrame:
    """Add value, kind and text columns for each key of the parsed document
    column ``doc``."""
    keys = list(dict.fromkeys(keys))
    values = df.select("*", *[field(doc, k).alias(f"_v_{k}") for k in keys])
    return values.select(
        "*",
        *[kind(Field(k).v).alias(f"_k_{k}") for k in keys],
        *[as_text(Field(k).v).alias(f"_t_{k}") for k in keys],
    )


def drop_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c[:3] in ("_v_", "_k_", "_t_")])


def is_falsy(f: Field) -> Column:
    """Python's falsiness of a JSON value; a missing value is falsy."""
    return (
        f.k.isNull()
        | (f.k == "null")
        | ((f.k == "boolean") & (f.t == "false"))
        | ((f.k == "number") & (F.try_variant_get(f.v, "$", "double") == 0))
        | ((f.k == "string") & (f.t == ""))
        | (f.k.isin("array", "object") & f.t.isin("[]", "{}"))
    )


def is_truthy(f: Field) -> Column:
    return ~is_falsy(f)


def text_or_empty(f: Field) -> Column:
    """The key's text; '' when the key is missing; NULL when it is null."""
    return F.when(f.k.isNull(), F.lit("")).otherwise(f.t)


def first_truthy_text(first: Field, second: Field) -> Column:
    """``first`` when truthy, else ``second`` exactly as it is."""
    return F.when(is_truthy(first), first.t).otherwise(second.t)


def json_or_null(f: Field) -> Column:
    """The JSON text of a truthy value (a string becomes a JSON string
    literal, not decoded); NULL for a falsy value."""
    return F.when(is_truthy(f), F.to_json(f.v))


def to_number(f: Field, precision: int, places: int) -> Column:
    """A JSON number or numeric string as ``DECIMAL(precision, places)``,
    rounded half away from zero; NULL for anything else or out of range."""
    return F.when(f.k.isin("number", "string"), f.t).try_cast(f"decimal({precision},{places})")


def to_integer(f: Field, sql_type: str) -> Column:
    """A JSON number or numeric string rounded half away from zero to a whole
    number of ``sql_type`` (int or bigint); NULL otherwise or out of range."""
    return F.when(f.k.isin("number", "string"), f.t).try_cast("decimal(38,0)").try_cast(sql_type)


# Date strings the loaders accept: an ISO date, optionally with a time of day
# and 1 to 6 fraction digits, ending in 'Z'.  Month, day and time fields may
# have one or two digits; the year has four.
DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}(T\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?Z)?$"
DATE_FORMAT = "yyyy-M-d"
DATETIME_FORMAT = "yyyy-M-d'T'H:m:s'Z'"
DATETIME_FRACTION_FORMAT = "yyyy-M-d'T'H:m:s.SSSSSS'Z'"

# Seconds from 1970-01-01 to 0001-01-01 and to 10000-01-01.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300800


def to_timestamp(f: Field) -> Column:
    """Normalise a JSON date value to ``TIMESTAMP_NTZ`` (UTC).

    Falsy values give NULL; ``true`` is one second after the epoch (a Python
    bool is an int); another number is epoch seconds, kept to the
    microsecond, within years 1 to 9999; a string must match
    ``DATE_PATTERN`` and be a real date and time (year 1 or later).
    Anything else is NULL.
    """
    secs = F.when((f.k == "boolean") & (f.t == "true"), F.lit(1).cast("decimal(38,9)")).when(
        f.k == "number", F.try_variant_get(f.v, "$", "decimal(38,9)")
    )
    in_range = (secs >= F.lit(MIN_EPOCH_SECONDS)) & (secs < F.lit(MAX_EPOCH_SECONDS)) & (secs != 0)
    from_number = F.when(
        in_range,
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.round(secs, 6).cast("decimal(18,6)")),
    )

    s = f.t
    parsed = (
        F.when(~s.contains("T"), F.try_to_timestamp(s, F.lit(DATE_FORMAT)))
        .when(s.contains("."), F.try_to_timestamp(s, F.lit(DATETIME_FRACTION_FORMAT)))
        .otherwise(F.try_to_timestamp(s, F.lit(DATETIME_FORMAT)))
    )
    from_string = F.when(s.rlike(DATE_PATTERN) & ~s.startswith("0000"), parsed.cast("timestamp_ntz"))
    return F.when(f.k.isin("boolean", "number"), from_number).when(f.k == "string", from_string)
