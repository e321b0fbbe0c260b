"""Checks and field access for NDJSON change envelopes.

Each line is parsed once into a ``VARIANT`` with ``try_parse_json``, which refuses
duplicate keys at any depth and truncated text. That parser stops at the end of
the first value, so the line is parsed inside a small frame that must close after it:
text behind the object then breaks the frame. Fields are read with
``try_variant_get`` so a bad value never fails a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE = "$.line[0]"
JSON_SPACE = " \t\r\n"
# Date and time of day with an offset or Z; seconds and their fraction may be absent.
INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_line(text: Column) -> Column:
    """The framed line as a VARIANT; read its fields with the functions below."""
    return F.try_parse_json(F.concat(F.lit('{"line":['), text, F.lit('],"end":true}')))


def is_json_object_text(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one complete JSON object (no duplicate keys, nothing behind it)."""
    starts = F.btrim(text, F.lit(JSON_SPACE)).startswith("{")
    alone = F.try_variant_get(parsed, "$.line[1]", "variant").isNull()
    return F.coalesce(parsed.isNotNull() & starts & alone, F.lit(False))


def is_malformed(text: Column, parsed: Column | None = None) -> Column:
    parsed = parse_line(text) if parsed is None else parsed
    return ~is_json_object_text(text, parsed)


def get_field(line: Column, path: str, data_type: str) -> Column:
    """A field of a parsed line; NULL when it is absent or of another type. ``path`` starts at the line: ``$.a.b``."""
    return F.try_variant_get(line, _LINE + path.removeprefix("$"), data_type)


def get_text(line: Column, path: str) -> Column:
    return get_field(line, path, "string")


def get_long(line: Column, path: str) -> Column:
    return get_field(line, path, "bigint")


def instant(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; NULL when the text is not a full date, time and offset."""
    return F.when(text.rlike(INSTANT), text.try_cast("timestamp"))
