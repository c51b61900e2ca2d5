"""Column expressions shared by the operators."""

from threadlens.functions.dates import epoch_to_timestamp, post_date, utc_date_of_timestamp
from threadlens.functions.numeric import round_half_even
from threadlens.functions.text import normalize_text, strip_markup, strip_urls

__all__ = [
    "epoch_to_timestamp", "post_date", "utc_date_of_timestamp", "round_half_even",
    "normalize_text", "strip_markup", "strip_urls",
]
