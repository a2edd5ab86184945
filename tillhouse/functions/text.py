"""Column expressions for names, labels and contact details."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, since CSV can't distinguish them from missing values."""
    return F.nullif(text, F.lit(""))


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return empty_to_null(F.lower(F.trim(text)))


def name_part(full_name: Column, position: int) -> Column:
    """Split a name on each space and return the part at 1-based ``position``, or null if absent."""
    return F.try_element_at(F.split(full_name, " ", position + 1), F.lit(position))


def email_key(email: Column) -> Column:
    """Normalize an email address for matching. Placeholders without an ``@`` become null."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def phone_key(phone: Column) -> Column:
    """Strip non-digits from a phone number. Placeholders without a nonzero digit become null."""
    return F.when(phone.rlike("[1-9]"), F.regexp_replace(phone, "[^0-9]", ""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def to_sql_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL literal, for DDL clauses that can't be parameterized."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
