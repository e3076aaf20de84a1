"""Text cleaning before scoring.

Two cleaners are offered. ``clean_text`` does what a cleaner for scoring is
meant to do: drop links, mentions and every character that is not an ASCII
letter or digit. ``clean_text_compat`` reproduces the older cleaner whose
pattern only removes punctuation directly followed by a space and leaves
links in place, for comparing against reports produced with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Links, mentions, then any single character that is not an ASCII letter or digit.
CLEAN_PATTERN = r"[A-Za-z]+://[^ \t\r\n]+|@[A-Za-z0-9_]+|[^0-9A-Za-z]"

# The older cleaner's pattern: a mention stopping at an underscore; a character
# other than an ASCII letter, digit, space or tab followed by a space; a spaced
# link form. \w and \S are Unicode-aware, as in the original.
COMPAT_PATTERN = r"(?U)(@[A-Za-z0-9]+)|([^0-9A-Za-z \t]) | (\w+:\ / \ / \S+)"

# Unicode white space plus the information separators U+001C..U+001F, which a
# plain split() treats as white space as well.
_WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_newlines(c: Column | str) -> Column:
    """Replace each line feed by one space; tabs and carriage returns stay."""
    return F.translate(_col(c), "\n", " ")


def clean_text(c: Column | str) -> Column:
    """Keep only ASCII letters, digits and single spaces; drop links and mentions.

    Null stays null; text with nothing left becomes ''.
    """
    spaced = F.regexp_replace(_col(c), CLEAN_PATTERN, " ")
    return F.trim(F.regexp_replace(spaced, " {2,}", " "))


def clean_text_compat(c: Column | str) -> Column:
    """The older cleaner: its pattern, then white space split and re-joined."""
    replaced = F.regexp_replace(_col(c), COMPAT_PATTERN, " ")
    return F.trim(F.regexp_replace(replaced, _WHITESPACE_RUN, " "))
