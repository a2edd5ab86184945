"""Strict parsing of CSV text and field values.

Spark's casts are lenient: they trim whitespace and accept ``2025-1`` as a date. Here, a value that
doesn't exactly match its type's format is parsed as null.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a quoted field only at the start of the field. Possessive quantifiers keep matching
# linear in time and avoid stack overflows on long fields. A record may be preceded by blank
# lines, or by a byte order mark at the start of the text.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD_PATTERN = (
    rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_MAX_SLICE_LENGTH = 2**31 - 2

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": rf"{_DECIMAL_PATTERN}(?:[eE][-+]?[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}(?: {_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?",
}
# Warehouse ingestion rejects prices in scientific notation and allows sub-microsecond timestamps.
ADMISSION_TYPE_PATTERNS = _TYPE_PATTERNS | {
    "double": _DECIMAL_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}(?: {_TIME_PATTERN}(?:\.[0-9]+)?)?",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strict(
    text: Column, data_type: str, type_patterns: Mapping[str, str] = _TYPE_PATTERNS
) -> Column:
    """Parse text as a string, bigint, double, date or timestamp_ntz, returning null if invalid."""
    if data_type == "string":
        return text
    return F.when(
        is_full_match(text, type_patterns[data_type]), text.try_cast(data_type)
    )


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, skipping the header and blank lines but keeping quoted newlines."""
    return F.slice(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), 2, _MAX_SLICE_LENGTH
    )


def csv_header(text: Column) -> Column:
    """Return the lowercased column names from the CSV header, or null if there are no records."""
    record = F.nullif(F.regexp_extract(text, _RECORD_PATTERN, 1), F.lit(""))
    return F.transform(csv_fields(record), lambda field: F.lower(csv_unquote(field)))


def csv_fields(record: Column) -> Column:
    """Split a CSV record into fields without unquoting them."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def csv_unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
