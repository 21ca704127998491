"""Column expressions shared by every layer.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from strata.functions.parsing import (
    BOOLEAN_FALSE_TOKENS,
    BOOLEAN_TRUE_TOKENS,
    NULL_TOKENS_BRONZE,
    NULL_TOKENS_TEXT,
    nullify_tokens,
    plain_number,
    rounded_whole,
    strict_date,
    strict_long,
    try_boolean,
)
from strata.functions.dates import (
    date_key,
    month_boundaries,
    parse_us_date,
    run_clock,
    year_boundaries,
)
from strata.functions.hashing import row_hash
from strata.functions.json import json_elements, json_entries, json_text, json_value

__all__ = [
    "BOOLEAN_FALSE_TOKENS", "BOOLEAN_TRUE_TOKENS", "NULL_TOKENS_BRONZE", "NULL_TOKENS_TEXT",
    "nullify_tokens", "plain_number", "rounded_whole", "strict_date", "strict_long",
    "try_boolean", "date_key",
    "month_boundaries", "parse_us_date", "run_clock", "year_boundaries", "row_hash",
    "json_elements", "json_entries", "json_text", "json_value",
]
