"""Column -> Column expressions shared by the jobs."""

from scorecraft.functions.expressions import (
    clean_name,
    flag,
    integer_text,
    is_one,
    logistic,
    normal_density,
    parse_date_any,
    percent_text,
    pythagorean,
    ranked_names_nulls_last,
    relabel_list,
    row_count_present,
    row_mean,
    safe_rate,
    split_two_numbers,
    sym_bin,
    threshold_label,
    top_names,
    weighted_sum,
)

__all__ = [
    "clean_name", "flag", "integer_text", "is_one", "logistic", "normal_density", "parse_date_any", "percent_text",
    "pythagorean", "ranked_names_nulls_last", "relabel_list", "row_count_present", "row_mean", "safe_rate",
    "split_two_numbers", "sym_bin", "threshold_label", "top_names", "weighted_sum",
]
