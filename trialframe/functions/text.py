"""Text clean-up shared by the cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, NBSP, ...)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def clean_text(text: Column) -> Column:
    """Trimmed text; blank becomes NULL; case kept."""
    trimmed = trim_space(text)
    return F.when(trimmed != "", trimmed)


def clean_code(text: Column) -> Column:
    """Trimmed, upper-cased code; blank becomes NULL."""
    return F.upper(clean_text(text))
