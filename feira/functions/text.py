"""Text cleanup expressions: review scores, place names and zip codes."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with a stroke or without a dot, which Unicode doesn't decompose.
STROKED = {"Ø": "O", "ø": "o", "Ł": "L", "ł": "l", "Đ": "D", "đ": "d", "Ħ": "H", "ħ": "h", "Ŧ": "T", "ŧ": "t", "ı": "i"}


def base_letters() -> dict[str, str]:
    """Every accented Latin letter with its base letter, from Unicode decomposition."""
    found = dict(STROKED)
    for c in map(chr, range(0xC0, 0x2000)):
        whole = unicodedata.normalize("NFD", c)
        if len(whole) > 1 and whole[0].isascii() and whole[0].isalpha():
            found[c] = whole[0]
    return found


_ACCENTED, _BASE = ("".join(x) for x in zip(*base_letters().items()))

_EDGE_SPACE = r"^\s+|\s+$"


def strip_spaces(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_score(c: Column) -> Column:
    """Review score text to int: optional sign and ASCII digits after trimming.

    Anything else (``'5.0'``, ``'n/a'``, ``''``, out-of-int-range) is NULL;
    out-of-range scores such as 9 are kept.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def unaccent(c: Column) -> Column:
    """Replace each accented Latin letter by its base letter, and drop combining marks."""
    return F.regexp_replace(F.translate(c, _ACCENTED, _BASE), r"\p{M}+", "")


def normalize_city(c: Column) -> Column:
    """Trimmed, lower-cased, unaccented city name; idempotent."""
    return F.lower(strip_spaces(unaccent(c)))  # a lone mark can hide a blank before it


def normalize_state(c: Column) -> Column:
    """Trimmed, upper-cased state code."""
    return F.upper(strip_spaces(c))


def zip5(c: Column) -> Column:
    """Integer zip prefix as a 5-character string with leading zeros; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_string("%05d", c))
