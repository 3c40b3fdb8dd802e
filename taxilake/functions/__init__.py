"""Column functions: casts, hashed keys, dates and code mappings."""

from taxilake.functions.casts import MONEY, source_kind, to_int, to_long, to_money
from taxilake.functions.codes import VENDOR_NAMES, map_codes, vendor_name
from taxilake.functions.dates import (duration_minutes, epoch_seconds, file_month, hours_between,
                                      month_start, month_text, months_touched)
from taxilake.functions.keys import NULL_KEY_PART, composite_hash, surrogate_key, time_text

__all__ = [
    "MONEY", "source_kind", "to_int", "to_long", "to_money",
    "VENDOR_NAMES", "map_codes", "vendor_name",
    "duration_minutes", "epoch_seconds", "file_month", "hours_between", "month_start", "month_text", "months_touched",
    "NULL_KEY_PART", "composite_hash", "surrogate_key", "time_text",
]
