"""Column expressions used by every job: cleaning, strict casts, key translation, hashing."""

from tidewater.functions.clean import (
    blank_to_null, strict_bigint, strict_date, strict_decimal, strict_int,
    strict_timestamp, translate_key, trim_text, upper_text,
)
from tidewater.functions.hashing import row_hash
