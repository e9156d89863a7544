"""Text normalisers with one definition of white space.

Java's ``\\s`` (and Spark's ``trim``) do not match the Unicode spaces that user text and
model output carry, so every operator uses the class below: tab, line feed, vertical tab,
form feed, carriage return, space, no-break space, ogham space, the U+2000-U+200A spaces,
line and paragraph separators, narrow no-break space, medium mathematical space,
ideographic space and the byte-order mark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters, in code-point order.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x20\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The same set as a Java regex character class.
WS_CLASS = r"[\t\n\x0B\f\r\x20\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

# The same set for DuckDB (RE2) patterns in reference SQL.
WS_CLASS_RE2 = r"[\t\n\v\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c) -> Column:
    """Strip leading and trailing white space (the full Unicode set above)."""
    return F.trim(col_of(c), F.lit(WS_CHARS))


def collapse_ws(c) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(col_of(c), WS_CLASS + "+", " ")


def is_blank(c) -> Column:
    """Null, empty or only white space."""
    return F.coalesce(ws_trim(c) == F.lit(""), F.lit(True))


def last_dot_extension(name) -> Column:
    """Text after the last dot, '' when there is no dot."""
    n = col_of(name)
    return F.when(F.instr(n, ".") > 0, F.substring_index(n, ".", -1)).otherwise(F.lit(""))
