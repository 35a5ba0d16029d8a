"""Column expressions shared by the operators."""

from burstscope.functions.stats import pearson, round_half_up, safe_ratio
from burstscope.functions.text import (
    ENGLISH_STOP_WORDS,
    TOKEN_PATTERN,
    char_length,
    is_blank,
    is_blank_or_whitespace,
    lower_unicode,
    word_tokens,
)
from burstscope.functions.time import epoch_to_timestamp, utc_day, utc_day_of_epoch, utc_month
from burstscope.functions.keys import seeded_key

__all__ = [
    "ENGLISH_STOP_WORDS",
    "TOKEN_PATTERN",
    "char_length",
    "epoch_to_timestamp",
    "is_blank",
    "is_blank_or_whitespace",
    "lower_unicode",
    "pearson",
    "round_half_up",
    "safe_ratio",
    "seeded_key",
    "utc_day",
    "utc_day_of_epoch",
    "utc_month",
    "word_tokens",
]
