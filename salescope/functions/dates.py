"""Date parsing that never throws under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUR_DIGIT_YEAR = r"^\s*[0-9]{4}(?![0-9])"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(c: Column) -> Column:
    """Parse exact ``yyyy-MM-dd`` text; any other shape or an impossible date is null."""
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def lenient_date(c: Column) -> Column:
    """Text-to-date cast that yields null instead of failing.

    Accepts surrounding white space, ``yyyy``, ``yyyy-M`` and ``yyyy-M-d``
    (missing parts are 1), optionally followed by a space or ``T`` and a time
    part, which is ignored. Impossible dates and other shapes are null.
    """
    return F.when(c.rlike(FOUR_DIGIT_YEAR), c.try_cast("date"))
