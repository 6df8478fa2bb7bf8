"""Numeric parsing, ratios, rounding and display formatting as Spark columns."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent, edge spaces allowed. Spark's own cast
# would also accept forms such as '12d', '0x1p3' or 'NaN', so the text is
# checked against this pattern before casting.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text is a decimal number under ``NUMBER``; null text gives false."""
    return F.coalesce(_col(c).rlike(NUMBER), F.lit(False))


def parse_number(c: Column | str, default: float = 0.0) -> Column:
    """The number a text holds; blank, null or non-numeric text gives ``default``."""
    c = _col(c)
    value = F.when(is_number_text(c), F.trim(c).try_cast("double"))
    return F.coalesce(value, F.lit(float(default)))


def scaled_ratio(num: Column | str, den: Column | str, factor: float = 0.7) -> Column:
    """``factor * num / den``, multiplying first; null when ``den`` is zero or null."""
    num, den = _col(num), _col(den)
    return F.try_divide(F.lit(float(factor)) * num, F.when(den != 0, den))


def _correctly_rounded(digits: int):
    """A vectorised UDF rounding each double from its exact binary value (Python's ``round``)."""

    @F.pandas_udf("double")
    def rounded(values: pd.Series) -> pd.Series:
        return values.map(lambda v: v if pd.isna(v) else round(float(v), digits))

    return rounded


_ROUNDERS: dict = {}


def round_metric(c: Column | str, digits: int = 4) -> Column:
    """Round a double to ``digits`` places, correctly rounded from its exact binary value.

    Neither ``round``/``bround`` (which scale a decimal copy of the value) nor
    ``format_number`` (which rounds its shortest decimal form) agree with a
    correctly rounded decimal formatting on every input, so this uses an
    Arrow-batched pandas UDF around Python's ``round``. It is meant for
    period-sized results such as the efficiency index, not for row-level data.
    """
    if digits not in _ROUNDERS:
        _ROUNDERS[digits] = _correctly_rounded(digits)
    return _ROUNDERS[digits](_col(c))


def round_whole(c: Column | str) -> Column:
    """Round to a whole number with halves toward +infinity (-2.5 gives -2)."""
    return F.floor(_col(c) + F.lit(0.5))


def format_whole(c: Column | str) -> Column:
    """The value rounded half toward +infinity, with comma thousands separators."""
    return F.format_number(round_whole(c), 0)


def format_quantity(c: Column | str, unit: str = "lbs") -> Column:
    """Display text such as '1,235 lbs'."""
    return F.concat(format_whole(c), F.lit(" " + unit))
