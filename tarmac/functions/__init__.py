"""Column expressions: flags, bands, keyed hashes and UTC renderings."""

from tarmac.functions.columns import (  # re-exported for callers
    at_or_after_days,
    delay_band,
    delivery_key,
    keyed_uniform,
    known,
    member_flag,
    month_name,
    precip_band,
    threshold_label,
    utc_date,
    utc_text,
    within,
)

__all__ = [
    "at_or_after_days", "delay_band", "delivery_key", "keyed_uniform", "known",
    "member_flag", "month_name", "precip_band", "threshold_label", "utc_date",
    "utc_text", "within",
]
