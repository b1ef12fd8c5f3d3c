"""Normalization of names and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Tabs and line breaks are treated as data and are not trimmed.
SPACE_CHARS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def trimmed(column: str) -> Column:
    """Trim leading and trailing Unicode spaces."""
    return F.btrim(column, F.lit(SPACE_CHARS))


def upper_code(column: str) -> Column:
    """Trim the code and convert it to uppercase."""
    return F.upper(trimmed(column))


def lower_code(column: str) -> Column:
    """Trim the code and convert it to lowercase."""
    return F.lower(trimmed(column))
