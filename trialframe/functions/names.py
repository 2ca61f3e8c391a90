"""Normalised keys for organisation names, so spelling variants meet on one key."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics mapped to their base letter, derived from Unicode decompositions."""
    source, target = [], []
    for code in range(0x00C0, 0x0250):
        letter = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFKD", letter) if not unicodedata.combining(c))
        if len(base) == 1 and base != letter and base.isascii():
            source.append(letter)
            target.append(base)
    return "".join(source), "".join(target)


ACCENTED, PLAIN = _accent_table()
# Letters that decompose to two ASCII letters or none, written out.
LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "đ": "d", "ł": "l", "þ": "th", "ð": "d", "ı": "i"}
# Legal-form words dropped at the end of a name.
LEGAL_SUFFIX = r"( (ltd|limited|inc|incorporated|llc|gmbh|ag|sa|s a|plc|co|corp|corporation|bv|nv|srl|spa))+$"
# A numbered site of an organisation: "<organisation> Site 12".
SITE_SUFFIX = r" site [0-9]+$"


def organisation_key(name: Column) -> Column:
    """Accent-folded, lower-cased, punctuation-free key without legal form or site number."""
    folded = F.lower(F.translate(name, ACCENTED, PLAIN))
    for letter, spelled in LIGATURES.items():
        folded = F.regexp_replace(folded, letter, spelled)
    words = F.trim(F.regexp_replace(F.regexp_replace(folded, "&", " and "), r"[^\p{L}\p{M}\p{N}]+", " "))
    words = F.regexp_replace(words, SITE_SUFFIX, "")
    words = F.regexp_replace(words, LEGAL_SUFFIX, "")
    key = F.trim(words)
    # A name of signs alone is its own key, so that no name is lost.
    return F.coalesce(F.nullif(key, F.lit("")), F.nullif(F.trim(name), F.lit("")))


def organisation_spelling(name: Column) -> Column:
    """The name without a trailing site number: how the organisation itself is written."""
    return F.regexp_replace(name, r"(?i)\s+site\s+[0-9]+\s*$", "")
