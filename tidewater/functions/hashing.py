"""Content hashes of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(c: Column) -> Column:
    # Length-prefix each value so that no two different tuples share an
    # encoding; NULL gets a marker without a colon, which no value has.
    text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def row_hash(*cols) -> Column:
    """SHA-256 (64 hex digits) of the values; equal iff the values are equal.

    Text is hashed as UTF-8. NULL and empty text hash differently, and
    shifting a value between columns changes the hash.
    """
    parts = [_encode(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.sha2(F.concat_ws("|", *parts), 256)
