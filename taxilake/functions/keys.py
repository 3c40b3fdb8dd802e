"""Hashed row identifiers.

Two key styles exist. The star model's trip id never becomes NULL: a NULL
part is replaced by a fixed sentinel before hashing. The windowed pipeline's
trip id is NULL as soon as one part is NULL, so such rows can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxilake.functions.util import as_col

# Text that stands for a NULL key part in surrogate keys (the value used by the
# common dbt_utils surrogate-key macro, so ids stay comparable with it).
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

def time_text(col) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text, the form keys hash.

    The first 19 characters of the ISO text form, which is much cheaper than
    a pattern formatter and drops any fraction of a second.
    """
    return F.substring(as_col(col).cast("string"), 1, 19)


def surrogate_key(*parts, sep: str = "-") -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``sep``; never NULL."""
    texts = [F.coalesce(as_col(p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws(sep, *texts))


def composite_hash(*parts, sep: str = "_") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; NULL if any part is."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(as_col(p).cast("string"))
    return F.md5(F.concat(*pieces))
