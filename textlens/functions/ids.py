"""Binary id columns as strings.

Corpus ids are 16 raw bytes. Side tables write the same id as a UUID string of those bytes in
reverse order, lower-case hex, dashed 8-4-4-4-12. Any other length is not a valid id and maps to
null, so it never joins and never counts as a user.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_BYTES = 16


def hex_id(col: Column | str) -> Column:
    """Lower-case hex of a binary id, used as the record id."""
    return F.lower(F.hex(F.col(col) if isinstance(col, str) else col))


def is_valid_id(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c) == F.lit(ID_BYTES)


def uuid_from_bytes(col: Column | str) -> Column:
    """Reversed-byte UUID string of a 16-byte id; null for null or any other length."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = F.regexp_extract_all(F.lower(F.hex(c)), F.lit("(..)"), 1)
    flipped = F.array_join(F.reverse(pairs), "")
    dashed = F.regexp_replace(
        flipped, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
    )
    return F.when(is_valid_id(c), dashed)


def normalize_key(col: Column | str) -> Column:
    """Text key of a side table: trimmed and lower-cased so case and space dirt still join."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def side_key(col: Column | str, dtype) -> Column:
    """Key of a side table whatever its stored type: binary ids become UUID strings."""
    from pyspark.sql.types import BinaryType

    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, BinaryType):
        return uuid_from_bytes(c)
    return normalize_key(c.cast("string"))
