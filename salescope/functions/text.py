"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Trim U+0020 spaces; an empty result becomes null."""
    return F.nullif(F.trim(c), F.lit(""))


def title_case(c: Column) -> Column:
    """Lower-case, then upper-case the first letter of each space-separated word.

    Only U+0020 separates words, so ``o'neil`` stays ``O'neil`` and inner runs
    of spaces are kept.
    """
    return F.initcap(F.lower(F.trim(c)))
