"""Topic catalogue, track lists and topic matching.

A topic is a named set of hashtags. A *match* is one tag occurrence of a post
whose normalised tag is listed under a topic; a tag listed under two topics
matches both, and a tag repeated in a post matches twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.hashtags import normalize_catalogue_tag, trim_space
from tagpulse.operators.joins import broadcast_if_small


def normalized_catalogue(topic_tags: DataFrame) -> DataFrame:
    """Distinct (topic, hashtag) with the topic trimmed and the tag normalised."""
    return (topic_tags
            .select(trim_space("topic").alias("topic"),
                    normalize_catalogue_tag("hashtag").alias("hashtag"))
            .filter(F.col("topic").isNotNull() & F.col("hashtag").isNotNull())
            .distinct())


def track_list(watch_tags: DataFrame, list_name: str | None = "watch_a") -> DataFrame:
    """Distinct normalised hashtags of one track list (all lists when None)."""
    rows = watch_tags if list_name is None else watch_tags.filter(F.col("list_name") == list_name)
    return (rows.select(normalize_catalogue_tag("hashtag").alias("hashtag"))
            .filter(F.col("hashtag").isNotNull()).distinct())


def catalogue_tags(catalogue: DataFrame) -> DataFrame:
    """Every hashtag some topic lists, once."""
    return catalogue.select("hashtag").distinct()


def match_topics(occurrences: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Occurrences joined to every topic listing their tag (inner join).

    The catalogue is a lookup table: broadcast when its size is checked
    small, otherwise a shuffle join.
    """
    return occurrences.join(broadcast_if_small(catalogue), "hashtag", "inner")


def filter_tracked(occurrences: DataFrame, tracked: DataFrame) -> DataFrame:
    """Occurrences whose tag is on the track list (left semi join)."""
    return occurrences.join(broadcast_if_small(tracked), "hashtag", "left_semi")
