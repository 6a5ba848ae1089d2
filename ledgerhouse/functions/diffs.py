"""Field-by-field difference of two row versions as a typed struct.

Each compared column becomes a struct field holding ``[left, right]`` when the two values
differ, and NULL otherwise. The struct keeps the value types (a JSON object would not), and
an all-NULL struct means the rows agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_diff(cols: Sequence[str], left: str = "s", right: str = "t", null_safe: bool = False) -> Column:
    """Struct of ``[left.col, right.col]`` for each column that differs.

    By default a NULL against a value is not a difference (SQL ``<>``); with
    ``null_safe=True`` it is, while two NULLs still agree.
    """
    fields = []
    for c in cols:
        lv, rv = F.col(f"{left}.{c}"), F.col(f"{right}.{c}")
        differs = ~lv.eqNullSafe(rv) if null_safe else (lv.isNotNull() & rv.isNotNull() & (lv != rv))
        fields.append(F.when(differs, F.array(lv, rv)).alias(c))
    return F.struct(*fields)


def diff_is_empty(diff: Column, cols: Sequence[str]) -> Column:
    """True when every field of a diff struct is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & diff[c].isNull()
    return cond


def differing_fields(diff: Column, cols: Sequence[str]) -> Column:
    """Names of the set fields of a diff struct, in column order."""
    names = F.array(*[F.when(diff[c].isNotNull(), F.lit(c)) for c in cols])
    return F.filter(names, lambda x: x.isNotNull())
