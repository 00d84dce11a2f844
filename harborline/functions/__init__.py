"""Column-level helpers built from Spark built-in functions (all JVM-side)."""

from harborline.functions.columns import (
    chain_dates,
    flag_rules,
    processing_days,
    repair_swapped,
    date_key,
    extract_offset,
    first_present,
    is_missing,
    null_sentinels,
    pct_half_up,
    plain_number_text,
    read_amount,
    read_int,
    ratio_half_up,
    read_long,
    restrict_domain,
    round_avg_half_up,
    round_sum_half_up,
    standardize_codes,
    strip_ws,
    violated,
)

__all__ = [
    "chain_dates", "flag_rules", "processing_days", "repair_swapped",
    "date_key", "extract_offset", "first_present", "is_missing",
    "null_sentinels", "pct_half_up", "plain_number_text", "read_amount", "read_int",
    "ratio_half_up", "read_long", "restrict_domain", "round_avg_half_up", "round_sum_half_up", "standardize_codes", "strip_ws",
    "violated",
]
