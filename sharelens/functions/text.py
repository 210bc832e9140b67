"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space in the Unicode sense: with (?U) Java's \s is the
# White_Space property (space, tab, newline, no-break space, em space, other
# space separators, line and paragraph separators). Plain trim() only removes
# ASCII spaces.
UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; keep the inside as is."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, UNICODE_EDGE_SPACE, "")


def normalise_kind(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case a free-typed category."""
    return F.lower(strip_unicode_space(col))
