"""Multi-column hashes: surrogate keys, row fingerprints and content digests."""

from collections.abc import Iterable

from kerbside.functions.sql import struct
from kerbside.schemas import Schema

NULL_MARKER = "<NULL>"


def surrogate_key(schema: Schema) -> str:
    """Return the MD5 of the columns joined by ``|``. Nulls use a marker to keep their position."""
    parts = (
        f"coalesce({_to_canonical_string(name, sql_type)}, '{NULL_MARKER}')"
        for name, sql_type in schema.items()
    )
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def _to_canonical_string(name: str, sql_type: str) -> str:
    """Cast a column to a canonical string: no negative zero, and no exponent from 1e7 to 1e16."""
    if sql_type != "double":
        return f"CAST({name} AS string)"
    fixed_point = (
        f"regexp_replace(CAST(try_cast({name} AS decimal(18, 2)) AS string), '0$', '')"
    )
    return f"IF(abs({name}) >= 1e7 AND abs({name}) < 1e16, {fixed_point}, CAST({name} + 0D AS string))"


def fingerprint(columns: Iterable[str]) -> str:
    """Return a fast 64-bit hash of the columns. Collisions are rare but possible.

    ``xxhash64`` skips nulls, so each column's null indicator is hashed as well.
    """
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def content_digest(columns: Iterable[str]) -> str:
    """Return the SHA-256 of the columns serialized as compact JSON, omitting null fields."""
    return f"sha2(to_json({struct(columns)}, map('ignoreNullFields', 'true')), 256)"
