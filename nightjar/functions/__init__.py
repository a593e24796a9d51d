"""Column expressions used by the plans."""

from nightjar.functions.columns import (
    employee_name,
    key_text,
    line_revenue,
    list_amount,
    month_label,
    month_start,
    normalized_name,
    utc_date,
    weighted,
)
from nightjar.functions.text import split_words

__all__ = [
    "employee_name",
    "key_text",
    "line_revenue",
    "list_amount",
    "month_label",
    "month_start",
    "normalized_name",
    "split_words",
    "utc_date",
    "weighted",
]
