"""Parsing the tab-separated text formats.

- tagged line: ``#tag TAB text``
- hashtag report line: ``#tag TAB total``
- sentiment report line: ``Topic TAB [total,[l1,l2,...]]``

Parsers never raise on bad input: a field that is missing or does not read
as a number becomes null (ANSI mode stays on; we use ``get`` and
``try_cast`` rather than indexing and casting).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_field(line: Column | str) -> Column:
    """Text before the first tab; the whole line when it has none."""
    return F.get(F.split(_col(line), "\t", 2), 0)


def rest_after_first_tab(line: Column | str) -> Column:
    """Everything after the first tab, further tabs included; null without a tab."""
    return F.get(F.split(_col(line), "\t", 2), 1)


def second_field(line: Column | str) -> Column:
    """The second tab-separated field (text stops at a second tab); null without a tab."""
    return F.get(F.split(_col(line), "\t", -1), 1)


def _try_bigint(c: Column) -> Column:
    return c.try_cast("bigint")


def _try_int(c: Column) -> Column:
    return c.try_cast("int")


def parse_total_field(field: Column | str) -> Column:
    """A base-10 integer with optional leading minus, white space around it ignored.

    Null when missing, empty, not an integer, or outside the 64-bit range.
    """
    t = F.regexp_replace(_col(field), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^-?[0-9]+\z"), _try_bigint(t))


# The body of a sentiment report line: '[' total ',' '[' labels ']' ']', with
# spaces allowed around every number, comma and bracket. The label list is
# checked piece by piece so that very long lists need no backtracking.
_BODY = r"^ *\[ *(-?[0-9]+) *, *\[([-0-9, ]*)\] *\] *\z"
_LABEL = r"^ *-?[0-9]+ *\z"


def parse_sentiment_body(body: Column | str) -> Column:
    """struct(total bigint, labels array<int>) or both null when malformed."""
    b = _col(body)
    matched = F.coalesce(b.rlike(_BODY), F.lit(False))
    inner = F.regexp_extract(b, _BODY, 2)
    pieces = F.split(inner, ",", -1)
    empty_list = F.trim(inner) == ""
    well_formed = matched & (empty_list | F.forall(pieces, lambda p: p.rlike(_LABEL)))
    labels = F.when(empty_list, F.array().cast("array<int>")).otherwise(
        F.transform(pieces, lambda p: _try_int(F.trim(p))))
    total = _try_bigint(F.regexp_extract(b, _BODY, 1))
    return F.when(well_formed & total.isNotNull(), F.struct(total.alias("total"), labels.alias("labels"))).otherwise(
        F.struct(F.lit(None).cast("bigint").alias("total"),
                 F.lit(None).cast("array<int>").alias("labels")))
