"""Row hashes, name-based UUIDs and deterministic pseudorandom numbers."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_RANDOM_HEX_DIGITS = 13


def row_hash_input(*columns: Column | str) -> Column:
    """Build the row hash input by concatenating values without a separator, skipping nulls."""
    return F.concat_ws("", *columns)


def row_hash(*columns: Column | str) -> Column:
    """Return the hex SHA-256 digest of :func:`row_hash_input`.

    There is no separator, so shifting a character into the next column produces the same hash.
    For change detection, compare the column values instead.
    """
    return F.sha2(row_hash_input(*columns), 256)


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_OID) -> Column:
    """Return the lowercase, hyphenated UUIDv5 (RFC 4122) of a name, or null for a null name."""
    digest = F.sha1(F.concat(F.lit(namespace.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        digest.substr(1, 8),
        F.lit("-"),
        digest.substr(9, 4),
        F.lit("-5"),
        digest.substr(14, 3),
        F.lit("-"),
        variant,
        digest.substr(18, 3),
        F.lit("-"),
        digest.substr(21, 12),
    )


def uniform(key: Column, seed: int | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined by the key and seed.

    Unlike ``rand``, the result is stable across repartitioning and task retries, and any SQL
    engine with MD5 can reproduce it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bits = F.conv(digest.substr(1, _RANDOM_HEX_DIGITS), 16, 10).cast("bigint")
    return (bits + 0.5) / float(16**_RANDOM_HEX_DIGITS)
