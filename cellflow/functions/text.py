"""Text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of letters or digits (any script), or a run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and newlines stay)."""
    return F.trim(c)


def norm(c: Column) -> Column:
    """Lower-case (Unicode) and trim spaces: the comparison form of category text."""
    return F.lower(F.trim(c))


def title_case(c: Column) -> Column:
    """Lower-case, trim, then capitalize the first character of every letter/digit run.

    Any character that is not a letter or digit (apostrophe, hyphen, space, dot)
    ends a run, so ``o'neil`` gives ``O'Neil`` and ``JEAN-LUC`` gives ``Jean-Luc``.
    NULL stays NULL and a blank value becomes ''.
    """
    pieces = F.regexp_extract_all(F.trim(F.lower(c)), F.lit(_WORD_OR_GAP), 0)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))
