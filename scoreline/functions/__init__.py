"""Column expressions shared by the operators."""

from scoreline.functions.columns import (
    home_flag,
    member,
    normal_draw,
    result_label,
    uniform,
    utc_date,
    utc_year,
)

__all__ = ["home_flag", "member", "normal_draw", "result_label", "uniform", "utc_date", "utc_year"]
