"""Text predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space: ASCII white space, Unicode separators
# (\p{Z}) and NEXT LINE (U+0085) all count as white space.
NON_SPACE_CLASS = r"[^\s\p{Z}\x{85}]"


def has_text(c) -> Column:
    """True when the string holds at least one non-white-space character."""
    s = F.col(c) if isinstance(c, str) else c
    return s.isNotNull() & s.rlike(NON_SPACE_CLASS)
