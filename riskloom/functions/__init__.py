"""Reusable Column builders."""

from riskloom.functions.columns import (
    DEFAULT_STATUS,
    HIGH_CUT,
    LOW_CUT,
    amount_cents,
    business_date,
    cents_to_amount,
    default_flag,
    default_from_target,
    mean_amount,
    mean_points_pct,
    probability_points,
    rate_pct,
    risk_tier,
    round_probability,
    rounded_ratio,
    status_from_target,
    term_label,
    utc_date,
)
