"""Column helpers: native Spark expressions, no Python UDFs."""

from storepulse.functions.dates import (
    PeriodBounds, bill_date_from_text, in_period, period_bounds, period_bounds_columns,
)
from storepulse.functions.numbers import (
    decimal_cents, ratio, whole,
)
from storepulse.functions.text import (
    card_key_for_store, employee_code_from_login, html_escape, money_text,
    normalized_code, phone_text, strip_blanks, whole_number_text,
)

__all__ = [
    "PeriodBounds", "bill_date_from_text", "in_period", "period_bounds", "period_bounds_columns",
    "decimal_cents", "ratio", "whole",
    "card_key_for_store", "employee_code_from_login", "html_escape", "money_text",
    "normalized_code", "phone_text", "strip_blanks", "whole_number_text",
]
