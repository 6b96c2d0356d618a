"""Decoding and parsing of raw text: record bytes, JSON payloads and time text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.functions.json_members import numbers_as_text
from cardwatch.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA

# ISO-8601 event time: date, 'T' or a space, time with optional fraction, and an
# optional 'Z' or +-HH:MM offset. Text without a zone is read as UTC.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

# Watchlist effective date: two-digit day, English month abbreviation in any
# letter case, four-digit year, 24-hour time; read as UTC.
EFFECTIVE_FROM_PATTERN = "dd-MMM-yyyy HH:mm:ss"
EFFECTIVE_FROM_SHAPE = r"^\d{2}-[A-Za-z]{3}-\d{4} \d{2}:\d{2}:\d{2}\z"


# One flat JSON object whose declared members have their expected types: a number for the amount, a
# boolean for is_international, text for the others; each may be null. Undeclared members may be any
# scalar. An amount of "-0" is left out, as its sign depends on how it is read.
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"(?:-?[1-9][0-9]*+|0)(?:\.[0-9]++)?+"
_MEMBER = (
    rf'"(?:(?!amount"|is_international")[^"\\]*+" ?: ?(?:{_TEXT}|null)'
    rf'|amount" ?: ?(?:{_NUMBER}|null)|is_international" ?: ?(?:true|false|null)'
    rf'|(?!(?:{"|".join(PAYLOAD_FIELDS)})")[^"\\]*+" ?: ?(?:{_NUMBER}|true|false))'
)
_AS_EXPECTED = rf"^\{{{_MEMBER}(?:, ?{_MEMBER})*+\}}\z"


def decode_utf8(raw: Column) -> Column:
    """Bytes as UTF-8 text; NULL stays NULL and invalid UTF-8 gives NULL."""
    return F.try_validate_utf8(raw.cast("string"))


def parse_payload(value: Column) -> Column:
    """Parse the JSON payload into a struct of its sixteen fields, each still a variant.

    Keys match case-sensitively and extra keys are ignored. Text that is not
    exactly one JSON object gives NULL. The text is read as the first of two array
    members, because the parser stops after a first value whatever follows it.
    Type the fields with :func:`payload_field`.
    """
    members = ", ".join(f"{name}: variant" for name in PAYLOAD_FIELDS)
    pair = F.from_json(
        F.concat(F.lit("["), value, F.lit(',{"_end":1}]')), f"array<struct<{members}, _end: int>>", {"allowSingleQuotes": "false"}
    )
    # one-element transform: the pair is parsed once and looked at three times
    whole = F.transform(F.array(pair), lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1))["_end"] == 1), F.get(p, F.lit(0))))
    return F.get(whole, F.lit(0))


def read_at_once(value: Column) -> Column:
    """Whether a payload, if it is JSON at all, is one flat object with every member of its expected type."""
    return value.rlike(_AS_EXPECTED)


def typed_payload(value: Column) -> Column:
    """The JSON payload as a struct of its sixteen fields, each in its type.

    Looking at the JSON type of every field costs more than parsing does. So payloads that
    :func:`read_at_once` accepts are read straight into their types; all others go by
    :func:`parse_payload` and :func:`payload_field`, with the same result.
    """
    checked = F.transform(
        F.array(parse_payload(value)), lambda parsed: F.struct(*[payload_field(name, value, parsed[name]).alias(name) for name in PAYLOAD_FIELDS])
    )
    return F.when(read_at_once(value), F.from_json(value, PAYLOAD_SCHEMA)).otherwise(F.get(checked, F.lit(0)))


def payload_field(name: str, value: Column, field: Column) -> Column:
    """The parsed ``field`` of this name in its type; NULL where the payload ``value`` has another JSON type.

    A number in a text field keeps its digits as they were sent.
    """
    kind = F.schema_of_variant(field)
    wanted = PAYLOAD_SCHEMA[name].dataType.simpleString()
    if wanted == "boolean":
        return F.when(kind == "BOOLEAN", field.cast("boolean"))
    if wanted == "double":
        return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), field.cast("double"))
    as_sent = F.from_json(numbers_as_text(value), f"{name} string")[name]
    return F.when(kind.isin("STRING", "BIGINT"), field.cast("string")).when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), as_sent)


def event_time(text: Column) -> Column:
    """Read transaction time text as an instant; any other shape gives NULL.

    Independent of the session time zone: text without a zone is taken as UTC.
    """
    iso = F.regexp_replace(text, " ", "T")
    zoned = F.when(iso.rlike(_HAS_ZONE), iso).otherwise(F.concat(iso, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_SHAPE), zoned.try_cast("timestamp"))


def effective_from_time(text: Column) -> Column:
    """Read ``dd-MMM-yyyy HH:mm:ss`` as UTC; other shapes and impossible dates give NULL."""
    return F.when(
        text.rlike(EFFECTIVE_FROM_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(EFFECTIVE_FROM_PATTERN + " Z")),
    )
