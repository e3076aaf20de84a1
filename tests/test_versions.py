"""Tables that are replaced as a whole, and the catalogue that jobs share through them."""

from __future__ import annotations

import pytest

from tagpulse import cli
from tagpulse.plans import common, feed, quality
from tagpulse.sinks.versions import read_version, write_version


def rows_of(df) -> list:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def numbers(spark, table: str) -> list[int]:
    return sorted(row[0] for row in read_version(spark, table).collect())


def test_the_latest_finished_version_counts(spark, tmp_path):
    table = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_version(spark, table)
    write_version(spark.range(3), table)
    before = read_version(spark, table)
    write_version(before.selectExpr("id + 10 AS id"), table)  # made from the table itself
    assert numbers(spark, table) == [10, 11, 12]
    assert sorted(row[0] for row in before.collect()) == [0, 1, 2]  # a reader that started earlier goes on

    with pytest.raises(Exception, match="made to fail"):
        write_version(spark.range(5).selectExpr("CAST(raise_error('made to fail') AS BIGINT) AS id"), table)
    assert numbers(spark, table) == [10, 11, 12]
    write_version(spark.range(0), table)
    assert numbers(spark, table) == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_published_catalogue_is_what_jobs_would_make_themselves(spark, tables, tmp_path, name):
    read = lambda: [rows_of(x) for x in (common.catalogue(spark, tables[name]), common.tracked(spark, tables[name]),
                                         common.tracked(spark, tables[name], None), quality.normalize_watch_lists(spark, tables[name]))]
    own = read()
    quality.publish_catalogue(spark, tables[name], str(tmp_path))
    spark.conf.set(common.CATALOGUE_CONF, str(tmp_path))
    try:
        assert read() == own
    finally:
        spark.conf.unset(common.CATALOGUE_CONF)


def test_commands_read_the_published_catalogue_and_replace_their_table(spark, tables, tmp_path, monkeypatch):
    """The commands share the session of the tests, which they must not end."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(type(spark), "stop", lambda session: None)
    catalogue, out, raw = str(tmp_path / "catalogue"), str(tmp_path / "out"), tables["sf0.001"]
    cli.main(["publish-catalogue", raw, catalogue])
    cli.main(["run", "topic_match_rows", raw, out, "--replace"])
    assert rows_of(read_version(spark, out)) == rows_of(feed.topic_match_rows(spark, raw))

    topic = common.catalogue(spark, raw).agg({"topic": "min"}).first()[0]
    table = f"{catalogue}/{common.PUBLISHED_TOPICS}"
    write_version(read_version(spark, table).filter(f"topic = '{topic}'"), table)
    try:
        cli.main(["--catalogue", catalogue, "run", "topic_match_rows", raw, out, "--replace"])
    finally:
        spark.conf.unset(common.CATALOGUE_CONF)
    assert {row[0] for row in read_version(spark, out).select("topic").distinct().collect()} == {topic}
