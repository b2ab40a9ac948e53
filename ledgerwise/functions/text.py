"""Text cleaning as Spark column expressions (JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end; (?U) makes \s follow the Unicode definition,
# so tabs, no-break and ideographic spaces are removed too, not only ' '.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"
# A zero-width split point after every character that is neither a letter nor a digit:
# each piece then starts a word (or is a lone separator).
_WORD_SPLIT = r"(?<=[^\p{L}\p{N}])"


def trim_unicode(col: Column) -> Column:
    """Trim all Unicode white space at both ends; inner tabs and line breaks stay."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def title_case(col: Column) -> Column:
    """Trim, then upper-case each word's first letter and lower-case the rest.

    A word starts at the beginning or after any character that is not a letter or
    digit, so 'anna-mariia' becomes 'Anna-Mariia' and "o'neil" becomes "O'Neil".
    """
    lowered = F.lower(trim_unicode(col))
    pieces = F.split(lowered, _WORD_SPLIT, -1)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def digits_only(col: Column) -> Column:
    """Keep only the ASCII digits 0-9."""
    return F.regexp_replace(col, "[^0-9]", "")
