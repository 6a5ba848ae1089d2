"""Vault surrogate keys: the MD5 digest of a business key, written as a UUID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_uuid_text(hex32: Column) -> Column:
    """32 hex digits split 8-4-4-4-12 by dashes. NULL in, NULL out."""
    return F.concat(
        F.substring(hex32, 1, 8), F.lit("-"),
        F.substring(hex32, 9, 4), F.lit("-"),
        F.substring(hex32, 13, 4), F.lit("-"),
        F.substring(hex32, 17, 4), F.lit("-"),
        F.substring(hex32, 21, 12),
    )


def hash_key(*cols, sep: str | None = None) -> Column:
    """MD5 of the UTF-8 text of the key columns, concatenated, shown as a UUID.

    Columns are cast to text as they are; with ``sep`` they are joined by it, otherwise
    with nothing in between (a link key hashes ``user_uid || login``). Any NULL part gives
    a NULL key, like SQL concatenation.
    """
    parts = [_col(c).cast("string") for c in cols]
    if sep is not None and len(parts) > 1:
        joined = []
        for i, p in enumerate(parts):
            if i:
                joined.append(F.lit(sep))
            joined.append(p)
        parts = joined
    text = parts[0] if len(parts) == 1 else F.concat(*parts)
    return as_uuid_text(F.md5(text))
