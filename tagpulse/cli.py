"""Command-line entry points: every job takes its input and output locations.

    python -m tagpulse.cli run <job> <tables folder> <output folder> [--replace]
    python -m tagpulse.cli publish-catalogue <tables folder> <catalogue folder>
    python -m tagpulse.cli hashtag-chart <report text folder> <output folder>
    python -m tagpulse.cli sentiment-chart <report text folder> <output folder>
    python -m tagpulse.cli capture <tables folder> <output folder>
    python -m tagpulse.cli quarantine <tables folder> <clean output> <quarantine output>
    python -m tagpulse.cli batch-hashtag-counts <landing> <reports output> <checkpoint> [--feed <start of file names>]
    python -m tagpulse.cli batch-topic-sentiment <landing> <tables folder> <reports output> <checkpoint> [--other-feed <start of file names>]
    python -m tagpulse.cli hashtag-totals <landing> <totals output> <checkpoint>
    python -m tagpulse.cli dedupe-posts <landing> <posts output> <checkpoint>
    python -m tagpulse.cli score-posts <landing> <tables folder> <scores output> <checkpoint>
    python -m tagpulse.cli relay <landing> <tables folder> <lines output> <checkpoint>
    python -m tagpulse.cli capture-stream <landing> <tables folder> <captures output> <checkpoint>
    python -m tagpulse.cli monitor <landing> <tables folder> <work folder> <checkpoint>
    python -m tagpulse.cli hashtag-windows <landing> <tables folder> <windows output> <checkpoint>
    python -m tagpulse.cli sentiment-windows <landing> <tables folder> <windows output> <checkpoint>
    python -m tagpulse.cli stop <checkpoint>
    python -m tagpulse.cli ingest <landing> <posts output> <quarantine output> <account output>
    python -m tagpulse.cli hashtag-flow <landing> <tables folder> <work folder> <chart output>
    python -m tagpulse.cli sentiment-flow <landing> <tables folder> <work folder> <chart output>
    python -m tagpulse.cli revise-topic-sentiment <tables folder> <revisions table> [--through <last date>]

Commands with a checkpoint process what has landed and end. With ``--live``
(not for windows) they look for new files every second until ``stop`` is called with
their checkpoint. Broken feed records go to ``<checkpoint>-quarantine``.

With ``--replace`` the output is a table of versions, of which the latest
counts. ``--catalogue <catalogue folder>`` before a command makes it read
the topics and track lists published there.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import functions as F

from tagpulse.plans import common, digest, feed, graph, labels, lines, quality, reports, revisions, tags, topics, upsert
from tagpulse.plans.ingest import ingest_landed_files
from tagpulse.session import build_session
from tagpulse.sinks.reports import write_capture
from tagpulse.sinks.versions import write_version
from tagpulse.sources.feed import stream_landed_records
from tagpulse.sources.text import read_report_lines
from tagpulse.streaming import flows, monitor, relay_reports, windows
from tagpulse.streaming import posts as post_jobs
from tagpulse.streaming.batches import stop_mark, tell_to_stop

MODULES = (digest, feed, graph, labels, lines, quality, reports, revisions, tags, topics, upsert)


def _job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def _report_table(spark, folder: str):
    # Report files as (report_path, line_no, line), the shape the parsers take.
    return read_report_lines(spark, folder).withColumnRenamed("source_path", "report_path")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagpulse")
    parser.add_argument("--catalogue", help="folder of published topics and track lists to read")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("run")
    p.add_argument("job")
    p.add_argument("tables")
    p.add_argument("out")
    p.add_argument("--replace", action="store_true", help="write a new version of the table that the output folder holds")
    p = sub.add_parser("publish-catalogue")
    p.add_argument("tables")
    p.add_argument("out")
    for name in ("hashtag-chart", "sentiment-chart"):
        p = sub.add_parser(name)
        p.add_argument("reports")
        p.add_argument("out")
    p = sub.add_parser("capture")
    p.add_argument("tables")
    p.add_argument("out")
    p = sub.add_parser("quarantine")
    p.add_argument("tables")
    p.add_argument("clean_out")
    p.add_argument("quarantine_out")
    for name in ("batch-hashtag-counts", "hashtag-totals", "dedupe-posts", "batch-topic-sentiment", "score-posts", "relay", "capture-stream",
                 "monitor", "hashtag-windows", "sentiment-windows"):
        p = sub.add_parser(name)
        p.add_argument("landing")
        if name not in ("batch-hashtag-counts", "hashtag-totals", "dedupe-posts"):
            p.add_argument("tables")
        p.add_argument("out")
        p.add_argument("checkpoint")
        if not name.endswith("windows"):
            p.add_argument("--live", action="store_true", help="go on until told to stop")
        if name in ("batch-hashtag-counts", "hashtag-totals"):
            p.add_argument("--feed", default="", help="count only files whose names start so")
        if name == "batch-topic-sentiment":
            p.add_argument("--other-feed", action="append", default=[], help="leave out files whose names start so")
    p = sub.add_parser("stop")
    p.add_argument("checkpoint")
    p = sub.add_parser("ingest")
    for name in ("landing", "posts_out", "quarantine_out", "out"):
        p.add_argument(name)
    for command in ("hashtag-flow", "sentiment-flow"):
        p = sub.add_parser(command)
        for name in ("landing", "tables", "work", "out"):
            p.add_argument(name)
    p = sub.add_parser("revise-topic-sentiment")
    p.add_argument("tables")
    p.add_argument("table")
    p.add_argument("--through", type=date.fromisoformat, help="last date of arrival to apply; by default the day before the feed's last")
    args = parser.parse_args(argv)

    spark = build_session(f"tagpulse-{args.command}")
    stop = stop_mark(spark, f"{args.checkpoint}-control") if getattr(args, "live", False) else None

    if args.catalogue:
        spark.conf.set(common.CATALOGUE_CONF, args.catalogue)

    if args.command == "run":
        rows = _job(args.job)(spark, args.tables)
        if args.replace:
            write_version(rows, args.out)
        else:
            rows.write.parquet(args.out)
    elif args.command == "publish-catalogue":
        quality.publish_catalogue(spark, args.tables, args.out)
    elif args.command == "hashtag-chart":
        reports.hashtag_chart_data(reports.parse_hashtag_lines(_report_table(spark, args.reports))) \
            .write.parquet(args.out)
    elif args.command == "sentiment-chart":
        reports.sentiment_chart_data(reports.parse_sentiment_lines(_report_table(spark, args.reports))) \
            .write.parquet(args.out)
    elif args.command == "capture":
        write_capture(feed.capture_topic_matches(spark, args.tables), args.out)
    elif args.command == "quarantine":
        checked = lines.tagged_lines(spark, args.tables).withColumn("reason", lines.line_defect(F.col("line")))
        checked.filter(F.col("reason").isNull()).select("line").write.text(args.clean_out)
        checked.filter(F.col("reason").isNotNull()).write.parquet(args.quarantine_out)
    elif args.command == "batch-hashtag-counts":
        relay_reports.run_batch_hashtag_counts(spark, args.landing, args.out, args.checkpoint, watch_prefix=args.feed, stop=stop)
    elif args.command == "batch-topic-sentiment":
        topics_ = [r[0] for r in common.catalogue(spark, args.tables).select("topic").distinct().collect()]
        relay_reports.run_batch_topic_sentiment(spark, args.landing, common.lexicon(spark, args.tables), args.out, args.checkpoint,
                                                relay_reports.feeds_for_topics(topics_), other_feeds=args.other_feed, stop=stop)
    elif args.command == "hashtag-totals":
        relay_reports.run_hashtag_totals(spark, args.landing, args.out, args.checkpoint, args.feed, stop=stop)
    elif args.command == "dedupe-posts":
        post_jobs.run_dedupe_posts(spark, args.landing, args.out, args.checkpoint, f"{args.checkpoint}-seen", stop=stop)
    elif args.command == "score-posts":
        post_jobs.run_score_posts(spark, args.landing, common.lexicon(spark, args.tables), args.out,
                                  args.checkpoint, f"{args.checkpoint}-seen", stop=stop)
    elif args.command == "relay":
        post_jobs.run_relay_tagged_lines(spark, args.landing, common.tracked(spark, args.tables), args.out,
                                         f"{args.out}-rows", args.checkpoint, f"{args.checkpoint}-seen", stop=stop)
    elif args.command == "capture-stream":
        post_jobs.run_capture_topic_matches(spark, args.landing, common.catalogue(spark, args.tables), args.out, f"{args.out}-lines",
                                            f"{args.checkpoint}-counters", args.checkpoint, f"{args.checkpoint}-seen", stop=stop)
    elif args.command == "monitor":
        monitor.run_feed_monitor(spark, args.landing, common.catalogue(spark, args.tables), common.lexicon(spark, args.tables),
                                 args.out, args.checkpoint, stop)
    elif args.command in ("hashtag-windows", "sentiment-windows"):
        records = stream_landed_records(spark, args.landing)
        stream = windows.windowed_tag_counts_stream(records, common.tracked(spark, args.tables)) if args.command == "hashtag-windows" \
            else windows.topic_sentiment_windows_stream(records, common.catalogue(spark, args.tables), common.lexicon(spark, args.tables))
        windows.run_windows(stream, args.out, args.checkpoint, args.command)
    elif args.command == "stop":
        tell_to_stop(spark, f"{args.checkpoint}-control")
    elif args.command == "ingest":
        ingest_landed_files(spark, args.landing, args.posts_out, args.quarantine_out).write.parquet(args.out)
    elif args.command == "hashtag-flow":
        flows.hashtag_flow(spark, args.landing, common.tracked(spark, args.tables), args.work).write.parquet(args.out)
    elif args.command == "sentiment-flow":
        flows.sentiment_flow(spark, args.landing, common.catalogue(spark, args.tables), common.lexicon(spark, args.tables),
                             args.work).write.parquet(args.out)
    elif args.command == "revise-topic-sentiment":
        posts = common.feed_for_text(spark, args.tables)
        revisions.revise_topic_sentiment(spark, posts, common.catalogue(spark, args.tables), common.lexicon(spark, args.tables),
                                         args.table, args.through or revisions.last_whole_date(posts))
    spark.stop()


if __name__ == "__main__":
    main()
