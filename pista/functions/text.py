"""Text helpers: the comparison key for natural keys, trimming and lengths."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Natural keys (codes, PNRs, documents, tags, flight numbers) compare ignoring
# case, accents and trailing spaces.
COLLATION = "UNICODE_CI_AI_RTRIM"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_key(c) -> Column:
    """The value under the key collation: equal keys compare, group and join as one."""
    return F.collate(_col(c), COLLATION)


def _unmarked() -> tuple[str, str]:
    """Accented Latin letters and their base letters; accents that stand alone come last and have none."""
    bases = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
    letters = {c: b for c, b in bases.items() if b.isascii()}
    return "".join(letters) + "".join(map(chr, range(0x300, 0x370))), "".join(letters.values())


ACCENTED, BASE_LETTERS = _unmarked()
_PLAIN = r"^[ -~]*\z"


def simple_key(c) -> Column:
    """A plain text that stands for the value's ``ci_key``, or null if none is found.

    Printable ASCII texts have equal keys exactly when they are the same in
    lower case without trailing spaces.  Any other text is stripped of its
    accents, and the result counts only if the collation calls both equal.
    """
    text = _col(c)
    bare = F.translate(text, ACCENTED, BASE_LETTERS)
    same = bare.rlike(_PLAIN) & (ci_key(bare) == ci_key(text))
    return F.when(text.rlike(_PLAIN), F.lower(F.rtrim(text))).when(same, F.lower(F.rtrim(bare)))


# White space stripped around feed values: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    """An empty text is a missing value; white space is kept as sent."""
    return F.nullif(_col(c), F.lit(""))


def too_long(c, n: int) -> Column:
    """True when the text has more than n characters (code points); false for null."""
    return F.coalesce(F.char_length(_col(c)) > F.lit(n), F.lit(False))


def full_name(first, last) -> Column:
    """First name, one space, last name, as stored; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))
