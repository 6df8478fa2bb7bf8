"""Column functions: parsing, cleaning, rounding and period keys."""

from wasteline.functions.dates import (
    MONTH_NAMES,
    is_valid_month,
    is_valid_year,
    month_key,
    month_number,
    parse_service_date,
    period_label,
    period_month_key,
    utc_timestamp,
    year_key,
    year_number,
)
from wasteline.functions.numbers import (
    NUMBER,
    format_quantity,
    format_whole,
    is_number_text,
    parse_number,
    round_metric,
    round_whole,
    scaled_ratio,
)
from wasteline.functions.text import (
    MISSING_LABEL,
    MISSING_TOKENS,
    clean_cell_label,
    clean_label,
    fold_label,
    is_missing,
    is_real_label,
    missing_to_null,
    normalize_header,
    trim_edges,
)

__all__ = [
    "MISSING_LABEL", "MISSING_TOKENS", "MONTH_NAMES", "NUMBER",
    "clean_cell_label", "clean_label", "fold_label", "format_quantity", "format_whole",
    "is_missing", "is_number_text", "is_real_label", "is_valid_month", "is_valid_year",
    "missing_to_null", "month_key", "month_number", "normalize_header", "parse_number",
    "parse_service_date", "period_label", "period_month_key", "round_metric", "round_whole",
    "scaled_ratio", "trim_edges", "utc_timestamp", "year_key", "year_number",
]
