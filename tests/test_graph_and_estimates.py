"""Iterative and approximate jobs against brute-force versions on the same tables."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tagpulse.operators.quantiles import exact_percentiles
from tagpulse.plans import graph, quality, tags, topics

SCALE = "sf0.01"


def test_components_match_union_find(spark, tables):
    folder = tables[SCALE]
    edges = [(r["tag_a"], r["tag_b"]) for r in tags.hashtag_cooccurrence(spark, folder)
             .filter(F.col("posts") >= graph.COMPONENT_MIN_POSTS).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["hashtag"]: (r["component"], r["size"]) for r in graph.hashtag_components(spark, folder).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark, tables):
    # A small made-up graph with uneven weights.
    edges = spark.createDataFrame([("#a", "#b", 3), ("#a", "#c", 1), ("#b", "#c", 2), ("#c", "#d", 5)],
                                  "tag_a string, tag_b string, posts long")
    got = {r["hashtag"]: (r["rank"], r["degree"]) for r in graph.weighted_rank(edges).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((4, 4))
    for a, b, p in [("#a", "#b", 3), ("#a", "#c", 1), ("#b", "#c", 2), ("#c", "#d", 5)]:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = p
    m = w / w.sum(axis=0)
    r = np.full(4, 0.25)
    for _ in range(1000):
        r = 0.15 / 4 + 0.85 * m @ r
    for n in nodes:
        assert got[n][0] == np.float64(r[idx[n]]).item() or abs(got[n][0] - r[idx[n]]) < 1e-9 * r[idx[n]]
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    assert got["#c"][1] == 3


def test_exact_percentiles_match_sorting(spark):
    # Made-up values per group, with repeats, negatives and one single-value group.
    rows = [("a", v) for v in [5, 1, 9, 9, 3, -4, 7, 7, 7, 100]] + [("b", 42)] + \
           [("c", v) for v in range(1000, 0, -3)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["p50"], r["p99"]) for r in
           exact_percentiles(df, ["g"], "v", {"p50": Fraction(1, 2), "p99": Fraction(99, 100)}).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = tuple(vals[max(1, -(-n * p.numerator // p.denominator)) - 1]
                     for p in (Fraction(1, 2), Fraction(99, 100)))
        assert got[g] == want


def test_approx_authors_within_allowance(spark, tables):
    folder = tables[SCALE]
    exact = {r["hashtag"]: (r["posts"], r["authors"]) for r in tags.distinct_authors_per_hashtag(spark, folder).collect()}
    est = {r["hashtag"]: (r["posts"], r["authors_est"]) for r in
           tags.approx_distinct_authors_per_hashtag(spark, folder).collect()}
    assert set(est) == set(exact)
    bad = [h for h, (p, a) in est.items() if abs(a - exact[h][1]) > 0.05 * exact[h][1] + 1]
    assert len(bad) <= 0.01 * len(est)
    assert all(1 <= a <= p and p == exact[h][0] for h, (p, a) in est.items())


def test_approx_lateness_within_rank_allowance(spark, tables):
    folder = tables[SCALE]
    late = quality._lateness(spark, folder)
    by_day = defaultdict(list)
    for r in late.collect():
        by_day[r["day"]].append(r["lateness_us"])
    for r in quality.approx_lateness_quantiles(spark, folder).collect():
        vals = sorted(by_day[r["day"]])
        n = len(vals)
        assert r["posts"] == n
        for q, col in ((0.5, "p50_us"), (0.99, "p99_us"), (0.999, "p999_us")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.001 * n + 1


def test_approx_polarity_quantiles_within_allowance(spark, tables):
    folder = tables[SCALE]
    tp = topics.topic_posts(topics._matches(spark, folder, carry=()))
    by_topic = defaultdict(list)
    for r in tp.collect():
        by_topic[r["topic"]].append(r["polarity"])
    for r in topics.approx_polarity_quantiles(spark, folder).collect():
        vals = sorted(by_topic[r["topic"]])
        n = len(vals)
        assert r["posts"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_top_hashtags_cover_heavy_tags(spark, tables):
    folder = tables[SCALE]
    trend = tags.daily_hashtag_trend(spark, folder).collect()
    totals = defaultdict(int)
    counts = {}
    for r in trend:
        totals[r["day"]] += r["occurrences"]
        counts[(r["day"], r["hashtag"])] = r["occurrences"]
    got = tags.approx_top_hashtags(spark, folder).collect()
    listed = defaultdict(set)
    for r in got:
        n = totals[r["day"]]
        assert abs(r["occurrences_est"] - counts[(r["day"], r["hashtag"])]) <= 0.005 * n
        listed[r["day"]].add(r["hashtag"])
    for (day, tag), c in counts.items():
        if c > totals[day] / 20:
            assert tag in listed[day]


def test_custom_scorer_equals_lexicon_job(spark, tables):
    from tagpulse.plans import feed
    folder = tables[SCALE]
    got = {r["post_id"]: r["score"] for r in feed.score_with_custom_scorer(spark, folder).collect()}
    want = {r["post_id"]: r["polarity"] for r in feed.score_post_polarity(spark, folder).collect()}
    assert got.keys() == want.keys()
    # A scorer is not called for null text, whose score stays null; the lexicon job gives it 0.0.
    assert all((got[k] is None and want[k] == 0.0) or abs(got[k] - want[k]) < 1e-12 for k in want)


def test_classifier_beats_majority_on_held_out_posts(spark, tables):
    from tagpulse.plans import labels
    out = labels.train_sentiment_classifier(spark, tables[SCALE])
    held = out.filter(F.col("human").isNotNull() & ~F.col("in_training"))
    rows = held.select("human", "predicted").collect()
    assert rows
    accuracy = sum(r["human"] == r["predicted"] for r in rows) / len(rows)
    counts = defaultdict(int)
    for r in rows:
        counts[r["human"]] += 1
    majority = max(counts.values()) / len(rows)
    assert accuracy > majority
    assert out.count() == out.select("post_id").distinct().count()
