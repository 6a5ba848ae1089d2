"""Column expressions shared by the operators. All are built from Spark's own functions."""

from ledgerhouse.functions.amounts import relative_difference
from ledgerhouse.functions.diffs import field_diff, diff_is_empty, differing_fields
from ledgerhouse.functions.draws import uniform_draw
from ledgerhouse.functions.hashing import hash_key, as_uuid_text
from ledgerhouse.functions.periods import GRAINS, period_start, validate_grains

__all__ = [
    "GRAINS", "as_uuid_text", "diff_is_empty", "differing_fields", "field_diff", "hash_key",
    "period_start", "relative_difference", "uniform_draw", "validate_grains",
]
