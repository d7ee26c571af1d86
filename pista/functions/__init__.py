"""Column expressions: text keys, lenient parsing and exact percentages.

Everything here builds native Spark expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from pista.functions.numeric import band, percent_hundredths, percent_round, ratio_at_least
from pista.functions.parse import (
    BOOL_FALSE_TOKENS,
    BOOL_TRUE_TOKENS,
    bool_token_known,
    lenient_bool,
    lenient_int,
    parse_date,
    parse_timestamp,
)
from pista.functions.text import blank_to_null, ci_key, COLLATION, full_name, simple_key, strip_ws, too_long

__all__ = [
    "BOOL_FALSE_TOKENS", "BOOL_TRUE_TOKENS", "COLLATION", "band", "blank_to_null",
    "bool_token_known", "ci_key", "full_name", "lenient_bool", "lenient_int", "parse_date",
    "parse_timestamp", "percent_hundredths", "percent_round", "ratio_at_least", "simple_key",
    "strip_ws", "too_long",
]
