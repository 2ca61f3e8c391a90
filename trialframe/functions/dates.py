"""Registry dates: full days, months or bare years, as text of uneven quality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialframe.functions.text import trim_space

# yyyy, yyyy-MM or yyyy-MM-dd; there is no year 0.
_DATE_SHAPE = r"^(?!0000)\d{4}(-\d{2}){0,2}$"


def parse_date(text: Column) -> Column:
    """Trimmed date text -> DATE at the first day of its period.

    Only ``yyyy-MM-dd``, ``yyyy-MM`` and ``yyyy`` are read; an impossible
    date such as 2020-02-30 or month 13 gives NULL, as does any other shape.
    """
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(_DATE_SHAPE), trimmed.try_cast("date"))


def date_precision(text: Column) -> Column:
    """'day', 'month' or 'year' for a date that parses; NULL otherwise."""
    size = F.char_length(trim_space(text))
    precision = F.when(size == 10, "day").when(size == 7, "month").otherwise("year")
    return F.when(parse_date(text).isNotNull(), precision)
