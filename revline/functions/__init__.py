"""Reusable column expressions and ordering helpers."""

from revline.functions.columns import (as_text, avg_where, business_order, clamp, count_where,
                                       days_between, fix_sign, flag, format_money, keep_first,
                                       month_start, quarter_start, ratio, replace_columns,
                                       round_half_away, segment, squeeze_space, strip_unicode,
                                       sum_where, tie_break_order, valid_email)

__all__ = ["as_text", "avg_where", "business_order", "clamp", "count_where", "days_between",
           "fix_sign", "flag", "format_money", "keep_first", "month_start", "quarter_start",
           "ratio", "replace_columns", "round_half_away", "segment", "squeeze_space",
           "strip_unicode", "sum_where", "tie_break_order", "valid_email"]
