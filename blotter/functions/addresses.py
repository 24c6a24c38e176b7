"""Address cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.isspace`` sees it: Java's Unicode white space
# (``(?U)\s``, which covers the no-break space) plus the four ASCII
# information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"

# Block number and direction at the start of an address: one or more digits,
# an optional white-space character, up to two ASCII letters and another
# optional white-space character.  The match is greedy and removed once.
BLOCK_PREFIX_PATTERN = r"(?U)^\d+" + _WS + r"?[A-Za-z]{0,2}" + _WS + "?"
WHITESPACE_RUN_PATTERN = r"(?U)" + _WS + "+"


def street_name(location: Column | str) -> Column:
    """Street name of an address: block prefix removed, white space collapsed, trimmed.

    Case and accents are kept; null stays null; an address holding only a
    block number becomes the empty string.  Note that the prefix may eat the
    first letters of a street (``100 MAIN ST`` gives ``IN ST``).
    """
    c = F.col(location) if isinstance(location, str) else location
    without_block = F.regexp_replace(c, BLOCK_PREFIX_PATTERN, "")
    collapsed = F.regexp_replace(without_block, WHITESPACE_RUN_PATTERN, " ")
    return F.trim(collapsed)
