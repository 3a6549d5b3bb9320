"""Decoding of activity payloads with built-in JSON variant expressions.

A payload is meant to be ``{"event_date":"yyyy-MM-dd","content_id":n,
"view_cnt":n,"gift_cnt":n}``. The rules below decide, per message, whether
it decodes and how each field reads. Everything is a JVM expression, so the
work stays inside whole-stage code generation and needs no Python worker.

Decoding rules:

* the value must be valid UTF-8 holding one JSON object; white space may
  precede it and anything after its closing brace is ignored;
* every key must be one of the four field names (case-sensitive), and a
  repeated key keeps its last value;
* ``content_id``, ``view_cnt`` and ``gift_cnt`` are JSON numbers, truncated
  toward zero, or strings of an optional minus and ASCII digits; null or
  absent reads as 0; each must fit a signed 64-bit integer;
* ``event_date`` is a string, null or absent.

The JSON literal ``null`` is a message to skip, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTER_FIELDS = ("content_id", "view_cnt", "gift_cnt")
DATE_FIELD = "event_date"

# Types a field may carry, as schema_of_variant spells them.
_NUMBER_TYPES = r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|STRING|VOID)"
_DATE_TYPES = r"(STRING|VOID)"
_ENTRY = (r"((content_id|view_cnt|gift_cnt): " + _NUMBER_TYPES
          + r"|event_date: " + _DATE_TYPES + r")")
# The whole object: only known keys, each with an accepted type.
OBJECT_SHAPE = r"^OBJECT<(" + _ENTRY + r"(, " + _ENTRY + r")*)?>\z"

# The producers' compact form: the four keys in this order, no white space,
# integers without leading zeros and short enough to fit 64 bits, an ASCII
# date string. Such payloads decode without a JSON parse.
_COMPACT_INT = r"(-?(?:0|[1-9][0-9]{0,17}))"
COMPACT_FORM = (r'^\{"event_date":"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}","content_id":' + _COMPACT_INT
                + r',"view_cnt":' + _COMPACT_INT + r',"gift_cnt":' + _COMPACT_INT + r"\}\z")

# A date written as yyyy-M-d: four-digit year, one- or two-digit month and day.
# (\z: the very end; $ would also match before a final line break.)
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
INTEGER_TEXT = r"^-?[0-9]+\z"

# A JSON number, its sign, integer digits, fraction digits and exponent, and
# the first object of a text that holds no other objects.
NUMBER_TEXT = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NUMBER_PARTS = r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?"
FIRST_OBJECT = r'^\s*\{(?:[^"}]++|"(?:[^"\\]++|\\.)*+")*+\}'


def key_text(name: str, any_case: bool = False) -> str:
    """A pattern for a key as JSON may write it: each character plain or as ``\\u00xx``."""
    def written(char: str) -> str:
        digits = "".join(f"[{digit}{digit.upper()}]" if digit.isalpha() else digit for digit in f"{ord(char):02x}")
        return char + r"|\\u00" + digits

    return "".join(f"(?:{'|'.join(written(char) for char in ({char, char.upper()} if any_case else {char}))})" for char in name)


def last_number(text: Column, name: str, any_case: bool = False) -> Column:
    """The text of the number under the last key ``name`` of a flat object, empty without one."""
    return F.regexp_extract(F.regexp_extract(text, FIRST_OBJECT, 0),
                            '(?s).*"' + key_text(name, any_case) + r'"\s*:\s*(' + NUMBER_TEXT + ")", 1)


def _field_type(json: Column, field: str) -> Column:
    """The variant type name of ``field`` (BIGINT, STRING, ...), NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(json, "$." + field, "variant"))


def _counter(json: Column, kind: Column, exact: Column, field: str) -> Column:
    """A counter as a signed 64-bit integer; NULL when it does not decode."""
    path = "$." + field
    as_text = F.try_variant_get(json, path, "string")
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(0).cast("bigint"))
            .when(kind == "STRING",
                  F.when(as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint")))
            # The variant keeps such numbers as doubles, which lose digits.
            .when(kind == "DOUBLE", exact)
            .otherwise(F.try_variant_get(json, path, "bigint")))


def exact_integer(number: Column) -> Column:
    """The integer part of a JSON number's text, NULL beyond a signed 64-bit integer.

    Works on the digits, so exponents and long fractions lose nothing.
    """
    part = lambda group: F.regexp_extract(number, "^" + NUMBER_PARTS + r"\z", group)
    digits = F.concat(part(2), part(3))
    significant = F.regexp_replace(digits, "^0+", "")
    exponent = F.coalesce(part(4).try_cast("int"), F.when(part(4).startswith("-"), -10**9).otherwise(
        F.when(part(4) == "", 0).otherwise(10**9)))
    length = F.length(part(2)) + exponent - (F.length(digits) - F.length(significant))
    whole = F.rpad(F.substring(significant, F.lit(1), length), F.greatest(length, F.lit(0)), "0")
    return (F.when(number == "", F.lit(None).cast("bigint"))
            .when((significant == "") | (length <= 0), F.lit(0).cast("bigint"))
            .when(length <= 19, F.concat(part(1), whole).try_cast("bigint")))


def decode_payload(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add the decoded fields of the payload in column ``value``.

    Added columns: ``_is_null`` (the JSON literal null), ``_decodable``,
    ``_problem`` (why it does not decode, else NULL), ``_event_date`` (the
    date string as sent), ``_day`` (its strict DATE) and ``_content_id``,
    ``_view_cnt``, ``_gift_cnt`` (BIGINT, NULL unless decodable).

    Payloads in the producers' own compact form (:data:`COMPACT_FORM`) are
    read with one pattern match and one split; only the others are parsed as
    JSON. The parse, the variant and its shape are computed once, in their
    own projections, so each field reads them instead of repeating the parse.
    """
    raw = F.col(value)
    df = df.withColumn("_text", raw.cast("string"))
    df = df.withColumn("_fast", F.coalesce(F.col("_text").rlike(COMPACT_FORM), F.lit(False)))
    fast = F.col("_fast")
    # Compact payloads split into ['', key, date, key, n, key, n, key, n, ''].
    df = df.withColumn("_parts", F.when(fast, F.split(F.col("_text"), r'[":,{}]+')))
    df = df.withColumn("_utf8", F.when(~fast, F.is_valid_utf8(F.col("_text"))))
    df = df.withColumn("_json", F.when(~fast & F.col("_utf8"), F.try_parse_json(F.col("_text"))))
    df = df.withColumn("_shape", F.schema_of_variant(F.col("_json")))
    json, shape = F.col("_json"), F.col("_shape")
    df = df.withColumns({"_kind_" + name: _field_type(json, name) for name in COUNTER_FIELDS})
    # Few payloads have exponents; one lambda for all counters keeps the generated code small.
    doubles = [F.col("_kind_" + name) == "DOUBLE" for name in COUNTER_FIELDS]
    numbers = F.array(*(F.when(is_double, last_number(F.col("_text"), name)) for is_double, name in zip(doubles, COUNTER_FIELDS, strict=True)))
    df = df.withColumn("_exact", F.when(doubles[0] | doubles[1] | doubles[2], F.transform(numbers, exact_integer)))
    df = df.withColumns({"_raw_" + name: _counter(json, F.col("_kind_" + name), F.col("_exact").getItem(i), name)
                         for i, name in enumerate(COUNTER_FIELDS)}
                        | {"_shape_ok": F.coalesce(shape.rlike(OBJECT_SHAPE), F.lit(False)),
                           "_date_raw": F.try_variant_get(json, "$." + DATE_FIELD, "string")})
    numbers_ok = F.lit(True)
    for name in COUNTER_FIELDS:
        numbers_ok = numbers_ok & F.col("_raw_" + name).isNotNull()
    decodable = fast | (F.col("_shape_ok") & numbers_ok)
    problem = (F.when(fast, F.lit(None).cast("string"))
               .when(raw.isNull(), F.lit("NULL value (tombstone)"))
               .when(F.length(raw) == 0, F.lit("empty value"))
               .when(~F.col("_utf8"), F.lit("not valid UTF-8"))
               .when(json.isNull(), F.lit("not valid JSON"))
               .when(~shape.startswith("OBJECT<"), F.lit("not a JSON object"))
               .when(~F.col("_shape_ok"), F.concat(F.lit("unknown field or wrong type: "), shape))
               .when(~numbers_ok, F.lit("counter is not a 64-bit integer")))
    df = df.withColumns({
        "_is_null": F.coalesce(F.is_variant_null(json), F.lit(False)),
        "_decodable": decodable,
        "_problem": problem,
    })
    d, parts = F.col("_decodable"), F.col("_parts")
    df = df.withColumns(
        {"_event_date": F.when(fast, parts.getItem(2)).when(d, F.col("_date_raw"))}
        | {"_" + name: F.when(fast, parts.getItem(4 + 2 * i).cast("bigint"))
                        .when(d, F.col("_raw_" + name))
           for i, name in enumerate(COUNTER_FIELDS)})
    df = df.withColumn("_day", strict_date(F.col("_event_date")))
    return df.drop("_text", "_fast", "_parts", "_utf8", "_json", "_shape", "_shape_ok", "_date_raw", "_exact",
                   *["_raw_" + name for name in COUNTER_FIELDS],
                   *["_kind_" + name for name in COUNTER_FIELDS])


def strict_date(text: Column) -> Column:
    """A DATE from ASCII ``yyyy-M-d`` naming a real day (year 1 on), else NULL.

    The pattern admits only the wanted shape; Spark's own date cast then
    rejects days that do not exist (such as February 30). This is far cheaper
    per row than a format-based parser.
    """
    return F.when(text.rlike(DATE_TEXT) & ~text.startswith("0000-"), text.try_cast("date"))


def verdict_columns(excluded_ids: list[int]) -> tuple[Column, Column, Column]:
    """Verdict, reason and typed date over the columns of :func:`decode_payload`.

    ``decode_payload`` also adds ``_day``, the strict DATE of ``_event_date``.

    The first rule that applies wins: ``skipped`` for the JSON literal null;
    ``rejected`` when the value does not decode; ``excluded`` for content ids
    in ``excluded_ids``; ``rejected`` for a date that is not ``yyyy-M-d`` of a
    real day or a negative number; ``accepted`` otherwise.
    """
    day = F.col("_day")
    content = F.col("_content_id")
    negative = (content < 0) | (F.col("_view_cnt") < 0) | (F.col("_gift_cnt") < 0)
    excluded = content.isin(list(excluded_ids)) if excluded_ids else F.lit(False)
    verdict = (F.when(F.col("_is_null"), F.lit("skipped"))
               .when(~F.col("_decodable"), F.lit("rejected"))
               .when(excluded, F.lit("excluded"))
               .when(day.isNull(), F.lit("rejected"))
               .when(negative, F.lit("rejected"))
               .otherwise(F.lit("accepted")))
    reason = (F.when(F.col("_is_null"), F.lit("JSON null"))
              .when(~F.col("_decodable"), F.col("_problem"))
              .when(excluded, F.lit("excluded content id"))
              .when(F.col("_event_date").isNull(), F.lit("missing event_date"))
              .when(day.isNull(), F.concat(F.lit("bad event_date: "), F.col("_event_date")))
              .when(negative, F.lit("negative number")))
    return verdict, reason, day
