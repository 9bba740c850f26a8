"""String column expressions used by the retail, profile and ledger jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, tabs and Unicode spaces included (``trim`` keeps tabs).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A valid e-mail: local@domain, no white space.  The local part uses letters,
# digits and . _ % + - and neither starts nor ends with a dot; the domain is two
# or more dot-separated labels of letters, digits and inner hyphens, the last
# label being at least two letters.
EMAIL_PATTERN = (
    r"^[A-Za-z0-9_%+-]([A-Za-z0-9._%+-]*[A-Za-z0-9_%+-])?"
    r"@([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}$"
)

# Word tokens: maximal runs of ASCII letters and the apostrophe.
WORD_PATTERN = r"[a-zA-Z']+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space (spaces, tabs, carriage returns) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def province(address: str | Column) -> Column:
    """Text after the last comma of ``street, town, province``, stripped."""
    return strip_ws(F.substring_index(_col(address), ",", -1))


def hyphen_part(address: str | Column, index: int) -> Column:
    """The ``index``-th (0-based) part of the text split on every hyphen; null if absent."""
    return F.get(F.split(_col(address), "-"), index)


def display_name(email: str | Column) -> Column:
    """Text before the first ``@`` with only its first character upper-cased."""
    local = F.substring_index(_col(email), "@", 1)
    return F.concat(F.upper(F.substring(local, 1, 1)), F.substring(local, 2, 1 << 30))


def is_valid_email(email: str | Column) -> Column:
    """True when the whole value is a well-formed address (see ``EMAIL_PATTERN``)."""
    c = _col(email)
    # ``$`` in Java also matches before a final line break, so reject any white space.
    return c.rlike(EMAIL_PATTERN) & ~c.rlike(r"\s")
