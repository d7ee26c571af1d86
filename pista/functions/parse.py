"""Lenient parsing of feed text, as the loader applies it before key checks.

Feeds arrive as text.  Integers may come as ' 12.0 ', booleans as 'Sí' or ' T ',
and dates must follow one fixed layout.  Each parser returns null for text it
does not understand instead of failing the job, so validation can report it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pista.functions.text import _col, strip_ws

# Boolean tokens after trimming and lower-casing.
BOOL_TRUE_TOKENS = ("1", "true", "t", "yes", "y", "si", "sí")
BOOL_FALSE_TOKENS = ("0", "false", "f", "no", "n")

# A decimal number in the plain or scientific notation: 7, 3.9, -3.9, 1e3, 12.0, .5
_DEC_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_LEAD_RE = r"^([+-]?[0-9]*)"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def lenient_int(c) -> Column:
    """Text to a 64-bit integer: trimmed integers exactly, decimals truncated toward zero.

    Anything else (empty, nan, inf, hex, '1_000', '1d', out of 64-bit range) is null.
    Without an exponent the integer digits are taken as they are, so truncation is
    exact however long the fraction; with one, the point moves by as many digits.
    """
    s = strip_ws(_col(c))
    lead = F.regexp_extract(s, _LEAD_RE, 1)
    whole = F.when(lead.isin("", "+", "-"), F.lit("0")).otherwise(lead)
    return (F.when(~s.rlike(_DEC_RE), F.lit(None).cast("bigint"))
            .when(~F.contains(F.lower(s), F.lit("e")), whole.try_cast("bigint"))
            .otherwise(_shifted(s)))


def _shifted(s: Column) -> Column:
    """Integer digits of a number in exponent notation, its sign kept; null out of range."""
    whole, fraction = F.regexp_extract(s, r"^[+-]?([0-9]*)", 1), F.regexp_extract(s, r"\.([0-9]*)", 1)
    written = F.regexp_extract(s, r"[eE]([+-]?[0-9]+)\z", 1)
    exponent = F.coalesce(written.try_cast("int"), F.when(written.startswith("-"), -100_000).otherwise(100_000))
    digits = F.concat(whole, fraction)
    point = F.length(whole) + F.greatest(F.least(exponent, F.lit(100_000)), F.lit(-100_000))
    # Beyond the digits and 20 places more, only zero is still in range.
    room = F.least(point, F.length(digits) + 20)
    kept = F.when(digits.rlike(r"^0*\z") | (point <= 0), F.lit("0")).otherwise(F.rpad(F.substring(digits, F.lit(1), room), room, F.lit("0")))
    return F.concat(F.when(s.startswith("-"), "-").otherwise(""), kept).try_cast("bigint")


def lenient_bool(c) -> Column:
    """Text to a boolean by the yes/no tokens; null for any other text or none."""
    s = F.lower(strip_ws(_col(c)))
    return (F.when(s.isin(*BOOL_TRUE_TOKENS), F.lit(True))
            .when(s.isin(*BOOL_FALSE_TOKENS), F.lit(False)))


def bool_token_known(c) -> Column:
    """True when the text is null or one of the boolean tokens."""
    return _col(c).isNull() | lenient_bool(c).isNotNull()


def parse_date(c) -> Column:
    """yyyy-MM-dd text to a date; impossible dates such as 2024-02-30 are null."""
    s = _col(c)
    return F.when(s.rlike(_DATE_RE), F.try_to_date(s, "yyyy-MM-dd"))


def parse_timestamp(c) -> Column:
    """yyyy-MM-dd HH:mm:ss text to a timestamp without time zone; invalid text is null.

    Built from its parts, so the session time zone never shifts the value.
    """
    s = _col(c)
    def part(a, n):
        return F.substring(s, a, n).cast("int")

    valid = s.rlike(_TS_RE) & (part(12, 2) < 24) & (part(15, 2) < 60) & (part(18, 2) < 60)
    return F.when(valid, F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)))
