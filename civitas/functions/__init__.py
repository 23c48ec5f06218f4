"""Column expressions shared by the jobs: periods, parsing of raw text, exact rounding."""

from civitas.functions.columns import (
    exact_ratio_round,
    in_year,
    is_blank,
    month_label,
    months_between_index,
    parse_amount,
    parse_code,
    parse_month,
    parse_person_id,
    year_start,
)

__all__ = [
    "exact_ratio_round",
    "in_year",
    "is_blank",
    "month_label",
    "months_between_index",
    "parse_amount",
    "parse_code",
    "parse_month",
    "parse_person_id",
    "year_start",
]
