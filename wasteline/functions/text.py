"""Text cleaning for spreadsheet cells, labels and headers.

Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet readers load as a missing value (the pandas 2.x
# default NA strings). The empty string is also missing.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Label written for a missing site or class, as the published ledger spells it.
MISSING_LABEL = "nan"

# Unicode white space plus the ASCII separators \x1c-\x1f, which Python's
# str.strip() also removes. (?U) makes Java's \s Unicode-aware.
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
EDGE_SPACE = rf"(?U)^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"
SPACE_RUN = rf"(?U){_SPACE_CLASS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a raw cell counts as missing: null, empty or a missing token."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(*MISSING_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """The cell text, or null when the cell is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def trim_edges(c: Column | str) -> Column:
    """Remove edge Unicode white space (and \\x1c-\\x1f), keeping case and inner spaces."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def clean_label(c: Column | str, missing: str = MISSING_LABEL) -> Column:
    """A label or period key: ``missing`` for null, else the text with edge space removed."""
    return F.coalesce(trim_edges(_col(c).cast("string")), F.lit(missing))


def clean_cell_label(c: Column | str, missing: str = MISSING_LABEL) -> Column:
    """A label from a raw sheet cell: missing cells (tokens included) give ``missing``."""
    return clean_label(missing_to_null(c), missing)


def normalize_header(c: Column | str) -> Column:
    """Header key: trimmed, lower-cased, white space runs collapsed; null gives ''."""
    c = F.coalesce(_col(c), F.lit(""))
    return F.lower(trim_edges(F.regexp_replace(c, SPACE_RUN, " ")))


def fold_label(c: Column | str) -> Column:
    """Case- and spacing-insensitive form of a label, used to find near-duplicate labels."""
    return F.lower(F.regexp_replace(_col(c), SPACE_RUN, " "))


def is_real_label(c: Column | str) -> Column:
    """True for labels that belong in a selector domain (not 'nan', not empty)."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(MISSING_LABEL, "")
