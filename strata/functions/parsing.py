"""Typing raw text: strict casts that fail the job, lenient ones that give NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" in the landed CSV files.
NULL_TOKENS_BRONZE = ("", "NA", "N/A", "NULL")
NULL_TOKENS_TEXT = ("", "NULL", "null")

# Accepted spellings of booleans, compared in lower case.
BOOLEAN_TRUE_TOKENS = ("true", "t", "yes", "y", "on", "1")
BOOLEAN_FALSE_TOKENS = ("false", "f", "no", "n", "off", "0")

# A plain decimal number: optional sign, digits, optional fraction. No
# thousands separators, exponents, currency signs or surrounding spaces.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_tokens(c: Column | str, tokens=NULL_TOKENS_BRONZE) -> Column:
    """The value, or NULL when it is one of ``tokens`` (exact match)."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def plain_number(c: Column | str, scale: int = 18) -> Column:
    """Text read as a plain decimal number, NULL when it is not one."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN),
                  c.try_cast(f"decimal(38,{scale})"))


def rounded_whole(c: Column | str, to_type: str = "decimal(38,0)") -> Column:
    """Round a number half away from zero to a whole number of ``to_type``.

    Spark's ``round`` on decimals rounds half up in magnitude (2.5 to 3,
    -2.5 to -3), which is the rounding the warehouse casts use; a plain
    integer cast would truncate instead.
    """
    return F.round(_col(c).cast("decimal(38,18)"), 0).cast(to_type)


def strict_long(c: Column | str) -> Column:
    """ANSI cast to BIGINT: text that is not an integer fails the job."""
    return _col(c).cast("bigint")


def strict_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date in ``fmt``; under ANSI mode a bad value fails the job."""
    return F.to_date(_col(c), fmt)


def try_boolean(c: Column | str) -> Column:
    """True or false for the accepted spellings in any case, else NULL."""
    low = F.lower(_col(c))
    return (F.when(low.isin(*BOOLEAN_TRUE_TOKENS), F.lit(True))
            .when(low.isin(*BOOLEAN_FALSE_TOKENS), F.lit(False)))
