"""Hashtag spelling rules.

Entity tags arrive without the ``#`` and in any case; catalogues and track
lists are typed by people and carry stray spaces, capitals or a missing
``#``. Both sides are brought to one form, ``#`` plus the Unicode lower-case
text, before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (includes no-break space).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_hashtag(entity_text: Column | str) -> Column:
    """An entity tag text (no ``#``) as ``#`` plus its lower-case form."""
    return F.concat(F.lit("#"), F.lower(_col(entity_text)))


def normalize_catalogue_tag(raw: Column | str) -> Column:
    """A catalogue or track-list entry: trimmed, lower-cased, ``#`` added if missing."""
    t = F.lower(trim_space(raw))
    return F.when(t.startswith("#"), t).otherwise(F.concat(F.lit("#"), t))
