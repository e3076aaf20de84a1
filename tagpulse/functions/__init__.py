"""Column -> Column expressions shared by the jobs."""

from tagpulse.functions.hashtags import normalize_catalogue_tag, normalize_hashtag, trim_space
from tagpulse.functions.lines import (
    first_field,
    parse_sentiment_body,
    parse_total_field,
    rest_after_first_tab,
    second_field,
)
from tagpulse.functions.text import clean_text, clean_text_compat, flatten_newlines
from tagpulse.functions.sentiment import NEGATORS, sentiment_label, tokens

__all__ = [
    "NEGATORS",
    "clean_text",
    "clean_text_compat",
    "first_field",
    "flatten_newlines",
    "normalize_catalogue_tag",
    "normalize_hashtag",
    "parse_sentiment_body",
    "parse_total_field",
    "rest_after_first_tab",
    "second_field",
    "sentiment_label",
    "tokens",
    "trim_space",
]
