"""Column expressions that parse and validate one reading payload.

A payload is valid when it is UTF-8 JSON text holding an object with an integer
``id``, a ``ts`` of exactly ``yyyy-MM-ddTHH:mm:ss``, an optional ``millis`` (an
integer 0-999 given as a JSON number or as digit text; missing or null means 0)
and a finite JSON number ``val``. Extra fields, key order and spacing do not
matter. Everything runs as JVM expressions inside whole-stage codegen; the
second, all-text parse is only evaluated for the rare rows whose typed parse
reported a problem.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from calorix import schemas

#: Rejection reasons, in the order in which they are tested.
REASONS = ("null_payload", "not_utf8", "not_json", "bad_id", "bad_ts", "bad_millis", "bad_val")

TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_JSON_SPACE = " \t\r\n"
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def payload_text(value: Column) -> Column:
    """The payload bytes as a string (bytes kept as they are)."""
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """Typed parse of the payload; a struct with the fields of :data:`schemas.PAYLOAD`."""
    return F.from_json(text, schemas.PAYLOAD, _PARSE_OPTIONS)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one well-formed JSON object (surrounding JSON whitespace allowed).

    The object parse stops at the end of the first object. When a brace closes before the end of the
    text, a second parse as the only element of an array makes sure that nothing follows the object.
    """
    stripped = F.btrim(text, F.lit(_JSON_SPACE))
    one_brace = F.locate("}", stripped) == F.char_length(stripped)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    alone = one_brace | F.coalesce(F.size(elements) == 1, F.lit(False))
    shaped = stripped.startswith("{") & stripped.endswith("}") & alone
    text_parse_ok = F.from_json(text, schemas.PAYLOAD_TEXT, _PARSE_OPTIONS)["_corrupt_record"].isNull()
    return shaped & F.when(parsed["_corrupt_record"].isNull(), F.lit(True)).otherwise(text_parse_ok)


def ts_seconds(ts_text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as UTC regardless of the session time zone; null when invalid.

    The exact shape is checked first, so the fast ISO-8601 cast (with an explicit
    ``Z``) only ever sees that shape; impossible dates such as 02-30 give null.
    """
    exact = ts_text.rlike(TS_PATTERN)
    return F.when(exact, F.concat(ts_text, F.lit("Z")).try_cast("timestamp"))


def millis_value(millis_text: Column) -> Column:
    """Milliseconds as an int: 0 when missing, null when not an integer 0-999.

    Digit text of any length is read as a number (leading zeros allowed); values
    beyond the integer range fail the cast and are rejected like any value above 999.
    """
    digits = millis_text.rlike(r"^[0-9]+\z")
    value = millis_text.try_cast("int")
    return F.when(millis_text.isNull(), F.lit(0)).when(digits, F.when(value <= 999, value))


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def rejection_reason(value: Column, text: Column, parsed: Column) -> Column:
    """The first rejection reason that applies to a payload, or null when it is a valid reading."""
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("null_payload"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~is_json_object(text, parsed), F.lit("not_json"))
        .when(parsed["id"].isNull(), F.lit("bad_id"))
        .when(ts_seconds(parsed["ts"]).isNull(), F.lit("bad_ts"))
        .when(millis_value(parsed["millis"]).isNull(), F.lit("bad_millis"))
        .when(~finite(parsed["val"]), F.lit("bad_val"))
    )


def reading_time(parsed: Column) -> Column:
    """Event time of a payload: ``ts`` read as UTC plus ``millis`` milliseconds."""
    return F.timestamp_add("MILLISECOND", millis_value(parsed["millis"]), ts_seconds(parsed["ts"]))
