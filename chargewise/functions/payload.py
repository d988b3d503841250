"""Column expressions for the JSON payload of a top-up notification.

The payload is parsed once with ``from_json`` against a fixed all-string
schema, so ``50.5`` and ``"50.5"`` both arrive as text and typing happens
afterwards. Numbers are put in quotes first: the parser would read them as
doubles and print ``12345678.90`` as ``1.23456789E7``. A payload that is not one JSON object (cut off, an array, a
scalar, empty or NULL) yields ``is_object = false`` and NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wire names of the payload fields, as spelled by the producer, and our
# column names for them.
PAYLOAD_FIELDS = {
    "serviceName": "service_name",
    "bussinessRst": "result_code",
    "chargefee": "fee_text",
    "receiveNotifyTime": "notify_time",
    "provinceCode": "province_text",
    "RequestId": "request_id",
    "gateway": "gateway",
}

CORRUPT_FIELD = "_corrupt_payload"

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS]
    + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# From where the last match ended: anything up to a number that isn't inside a string, then that number. What
# follows it must close a value, so a number that is malformed, or stands where a name should, stays as it is.
# Possessive quantifiers keep the match linear, and free of recursion, for texts of any length.
_NUMBER_PATTERN = (r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
                   r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])")
# A field with a number whose text the parser may change: one with a fraction or exponent, or a negative zero.
_CHANGING_NUMBER = r":\s*+-?(?:[0-9]++[.eE]|0)"


def quoted_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string of the same characters.

    Text that isn't valid JSON stays invalid.
    """
    return F.regexp_replace(text, _NUMBER_PATTERN, '$1"$2"')


def payload_text(value: Column) -> Column:
    """The payload bytes as UTF-8 text; NULL stays NULL."""
    return value.cast("string")


def _is_one_value(text: Column) -> Column:
    """False when more text follows the first JSON value, which the parser itself doesn't read.

    An object whose only closing brace is its last character has nothing after it. Others are
    read once more, as the only element of an array.
    """
    alone = F.instr(text, "}") == F.length(text)
    return alone | F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def parse_payload(text: Column) -> Column:
    """A struct of the wire fields as text plus the corrupt-record column; NULL if text follows it."""
    return F.when(_is_one_value(text), F.from_json(
        F.when(text.rlike(_CHANGING_NUMBER), quoted_numbers(text)).otherwise(text), PAYLOAD_SCHEMA, _JSON_OPTIONS))


def is_json_object(parsed: Column) -> Column:
    """True when the parsed payload was exactly one JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()


def payload_columns(parsed: Column) -> list[Column]:
    """The wire fields under our names, NULL unless the payload is an object."""
    ok = is_json_object(parsed)
    return [F.when(ok, parsed[wire]).alias(name) for wire, name in PAYLOAD_FIELDS.items()]
