"""Toxic passages as maximum-scoring segments of a text, learned from labelled documents.

Each word scores the log-odds that a labelled document with it is toxic. The
counts behind them are smoothed with Dirichlet priors from the general to the
special: the first four bytes of a word are the prior of its first six, and
these of the whole word, so unseen forms of a known insult score like it. One
scan over a text then finds all its maximal segments of positive score
(Ruzzo and Tompa). How high the best segment of a clean text of some length
gets by chance follows an extreme-value distribution; measured against it,
the best segment and all others that stand out from chance together give the
document's probability of being toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.wordscan import IS_SPACE, LOWER, close, eights, pieces, scramble, span_hashes, utf8, words
from tagpulse.operators.joins import broadcast_if_small

#: Counters for the first four bytes, the first six and the whole of a word: two to these powers.
LEVELS = ((4, 16), (6, 18), (None, 20))
#: Documents that a prior weighs as much as.
PRIOR = 4.0
#: What each word costs a segment, so that chance finds do not add up.
COST = 1.0
#: A passage counts as found when chance brings less than this many as good in a clean text.
EXPECTED = 0.05

GAP = IS_SPACE.copy()
GAP[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def word_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The counter of each word on each level, where words start, their lengths, and each text's first word."""
    data, at = utf8(close(texts))
    data = LOWER[data]
    starts, sizes, first = words(data, at, GAP)
    lanes, out = eights(data), []
    for most, bits in LEVELS:
        hashes = span_hashes(lanes, starts, sizes) if most is None else \
            scramble((lanes[starts] & np.uint64(256 ** most - 1)) & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - np.minimum(sizes, most)) * 8).astype(np.uint64)))
        out.append((hashes >> np.uint64(64 - bits)).astype(np.int64))
    return out, starts, sizes, first


def segments(scores: np.ndarray, high: np.ndarray, names: np.ndarray | None = None) -> list[tuple[float, int, int]]:
    """All maximal segments (score, first, last + 1) of a text; ``high`` lists its words of positive score.

    Each positive word opens a segment, which swallows earlier ones as long
    as that makes it score more than each of its beginnings and ends. Each keeps
    the place of the nearest earlier one that starts lower, so the scan takes linear time.

    ``names`` tells which words of ``high`` are the same. A word repeated a
    hundred times in a passage says no more than once, so there it only costs
    from its second use on. A passage ends where its score is used up, or
    where a repeated word scores more as the start of a new one.
    """
    sums = np.append(0.0, np.cumsum(scores, dtype=np.float64))
    done: list[tuple[float, float, int, int, int]] = []
    found: list[tuple[float, float, int, int, int]] = []
    start, taken, used = 0.0, 0.0, set()
    for word, name in zip(high.tolist(), (high if names is None else names).tolist()):
        low, top, begin = float(sums[word]) - taken, float(sums[word + 1]) - taken, word
        if low <= start or name in used:
            if low - start - COST > top - low:
                taken += top - low + COST
                continue
            done += found
            found, start, used = [], low, set()
        used.add(name)
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= top:
                break
            low, begin = found[j][0], found[j][2]
            del found[j:]
        found.append((low, top, begin, word + 1, j))
    return [(top - low, begin, end) for low, top, begin, end, _ in done + found]


@dataclass
class Model:
    """Word counts by level, and how the segments of a text become a probability."""

    seen: list[np.ndarray]
    toxic: list[np.ndarray]
    share: float
    decay: float = 1.0
    rate: float = 1.0
    bias: float = 0.0
    slope: float = 1.0

    def scores(self, buckets: list[np.ndarray]) -> np.ndarray:
        """The log-odds of each word, less its cost."""
        chance = np.full(len(buckets[0]), self.share)
        for bucket, seen, toxic in zip(buckets, self.seen, self.toxic):
            chance = (toxic[bucket] + PRIOR * chance) / (seen[bucket] + PRIOR)
        return np.log(chance / (1 - chance)) - np.log(self.share / (1 - self.share)) - COST

    def surprise(self, evidence: Column) -> Column:
        """Minus the logarithm of how often a clean text of that length holds segments as good by chance."""
        return F.lit(self.decay) * evidence["best"] - F.log(F.lit(self.rate) * F.greatest(evidence["n_words"], F.lit(1))) + evidence["others"]

    def others(self, found: list[tuple[float, int, int]], scores: np.ndarray, high: np.ndarray, names: np.ndarray) -> float:
        """What the :func:`segments` other than the best add to the surprise.

        Those count of which chance brings less than ``EXPECTED`` as good. That many
        independent finds can come in any order, hence the number of orders.
        Words that a better segment has already are no independent find.
        """
        chance, n, total, used = math.log(self.rate * max(len(scores), 1)), 0, 0.0, set()
        bar = chance - math.log(EXPECTED)
        for score, begin, end in sorted((x for x in found if self.decay * x[0] > bar), reverse=True):
            a, b = np.searchsorted(high, (begin, end)).tolist()
            own = dict(zip(reversed(names[a:b].tolist()), reversed(scores[high[a:b]].tolist())))
            score -= sum(x + COST for name, x in own.items() if name in used)
            used |= own.keys()
            if self.decay * score > bar:
                total += self.decay * score - chance if n else 0.0
                n += 1
        return total + math.lgamma(n + 1)

    def probability(self, evidence: Column) -> Column:
        """That a text with this :func:`evidence` is toxic, from 0 to 1."""
        x = F.lit(self.bias) + F.lit(self.slope) * self.surprise(evidence)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def evidence(text: str, model) -> Column:
    """Column ``best`` (score of the best segment, 0 if there is none), ``n_words`` and ``others`` of each text.

    ``model`` is a broadcast :class:`Model`; see there for ``others``.
    """

    @F.arrow_udf("struct<best: double, n_words: bigint, others: double>")
    def searched(texts: pa.Array) -> pa.Array:
        best, others, counts = [], [], []
        for a, b in pieces(texts):
            buckets, _, _, first = word_buckets(texts[a:b])
            scores, top, more = model.value.scores(buckets), np.zeros(b - a), np.zeros(b - a)
            high = np.flatnonzero(scores > 0)
            edges = np.searchsorted(high, first)
            for row in np.flatnonzero(np.diff(edges)).tolist():
                own = high[edges[row]: edges[row + 1]]
                text = scores[first[row]: first[row + 1]], own - first[row], buckets[-1][own]
                found = segments(*text)
                top[row], more[row] = max(found)[0], model.value.others(found, *text)
            best.append(top)
            others.append(more)
            counts.append(np.diff(first))
        flat = [np.concatenate(x) if x else np.zeros(0) for x in (best, counts, others)]
        return pa.StructArray.from_arrays([pa.array(flat[0], pa.float64()), pa.array(flat[1].astype(np.int64)), pa.array(flat[2], pa.float64())],
                                          ["best", "n_words", "others"])

    return searched(text)


def passages(text: str, model, expected: float = EXPECTED) -> Column:
    """Column of each text's toxic passages: ``start`` and ``length`` in bytes, and ``score``."""

    @F.arrow_udf("array<struct<start: bigint, length: bigint, score: double>>")
    def found(texts: pa.Array) -> pa.Array:
        out, m = [], model.value
        for a, b in pieces(texts, 1):  # a text at a time: positions count from its start
            buckets, starts, sizes, first = word_buckets(texts[a:b])
            scores = m.scores(buckets)
            high = np.flatnonzero(scores > 0)
            least = np.log(m.rate * max(len(scores), 1) / expected) / m.decay
            out += [[] for _ in range(b - a - 1)]
            out.append([{"start": int(starts[i]), "length": int(starts[j - 1] + sizes[j - 1] - starts[i]), "score": score}
                        for score, i, j in segments(scores, high, buckets[-1][high]) if score >= least])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])))

    return found(text)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and how many toxic ones, have a word in each counter; the level -1 counts the texts."""
    totals = [np.zeros((2, 1 << bits), np.int64) for _, bits in LEVELS]
    n = np.zeros(2, np.int64)
    for batch in batches:
        toxic = batch["label"].to_numpy(zero_copy_only=False) == 1
        n += [len(toxic), toxic.sum()]
        for a, b in pieces(batch["text"]):
            buckets, _, _, first = word_buckets(batch["text"][a:b])
            owner = np.repeat(np.arange(b - a), np.diff(first))
            for total, bucket, (_, bits) in zip(totals, buckets, LEVELS):
                pairs = np.unique(owner << bits | bucket)
                bucket = pairs & (1 << bits) - 1
                total[0] += np.bincount(bucket, minlength=1 << bits)
                total[1] += np.bincount(bucket[toxic[a:b][pairs >> bits]], minlength=1 << bits)
    for level, total in [(-1, n[:, None]), *enumerate(totals)]:
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), level, np.int32)), pa.array(used),
                                          pa.array(total[0][used]), pa.array(total[1][used])], ["level", "bucket", "seen", "toxic"])


def _fit_chance(model: Model, clean) -> None:
    """Fit the chance distribution to clean texts; ``clean`` has columns best, n_words, n."""
    s, length, n = (clean[c].to_numpy(float) for c in ("best", "n_words", "n"))
    low, high = 0.05, 20.0
    for _ in range(60):  # maximum likelihood: one equation for the decay, then the rate follows
        decay = (low + high) / 2
        w = n * length * np.exp(-decay * s)
        low, high = (decay, high) if 1 / decay > (n * s).sum() / n.sum() - (w * s).sum() / w.sum() else (low, decay)
    model.decay, model.rate = float(decay), float(n.sum() / (n * length * np.exp(-decay * s)).sum())


def _fit_probability(model: Model, bins) -> None:
    """Fit the probability to all texts; ``bins`` has columns surprise, label, n."""
    x, y, n = bins["surprise"].to_numpy(float), (bins["label"] == 1).to_numpy(float), bins["n"].to_numpy(float)
    middle, spread = np.average(x, weights=n), max(x.std(), 1e-6)
    design, at = np.stack([np.ones_like(x), (x - middle) / spread], 1), np.zeros(2)

    def loss(at: np.ndarray) -> float:
        z = design @ at
        return (n * (np.logaddexp(0, z) - y * z)).sum() + 0.05 * (at ** 2).sum()

    for _ in range(100):  # logistic regression by Newton's method, with a weak prior
        chance = 1 / (1 + np.exp(-design @ at))
        step = np.linalg.solve((design.T * (n * chance * (1 - chance))) @ design + 0.1 * np.eye(2),
                               design.T @ (n * (chance - y)) + 0.1 * at)
        size = 1.0
        while size > 1e-6 and loss(at - size * step) > loss(at):
            size /= 2
        at = at - size * step
    model.slope = float(max(at[1] / spread, 0.0))
    model.bias = float(at[0] - model.slope * middle)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"):
    """A broadcast :class:`Model` learned from all labelled documents (label 1: toxic).

    Two thirds of them, by a hash of the id, give the word counts, the rest
    the calibration. Rows with a null id or label are not used. What reaches
    the driver are the counters, whose number is fixed.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .dropna().groupBy("id").agg(F.max("label").alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(broadcast_if_small(marked), "id")
    part = F.pmod(F.xxhash64("id"), F.lit(3))
    counts = rows.filter(part > 0).select("text", "label") \
        .mapInArrow(_document_counts, "level int, bucket bigint, seen bigint, toxic bigint") \
        .groupBy("level", "bucket").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).toArrow()
    seen, toxic = ([np.zeros(1 << bits, np.float32) for _, bits in LEVELS] for _ in range(2))
    level, bucket, n, bad = (counts[c].to_numpy() for c in ("level", "bucket", "seen", "toxic"))
    for i in range(len(LEVELS)):
        own = level == i
        seen[i][bucket[own]], toxic[i][bucket[own]] = n[own], bad[own]
    share = float((bad[level == -1].sum() + 1) / (n[level == -1].sum() + 10))
    del counts, level, bucket, n, bad
    model = Model(seen, toxic, share)
    context = docs.sparkSession.sparkContext
    held_out = rows.filter(part == 0)
    draft = context.broadcast(model)
    clean = held_out.filter("label != 1").select(evidence("text", draft).alias("e")) \
        .groupBy(F.round("e.best", 1).alias("best"),
                 F.pow(F.lit(2.0), F.round(F.log2(F.greatest("e.n_words", F.lit(1))))).alias("n_words")) \
        .agg(F.count(F.lit(1)).alias("n")).toPandas()
    draft.unpersist()
    if len(clean):
        _fit_chance(model, clean)
    draft = context.broadcast(model)
    bins = held_out.select("label", evidence("text", draft).alias("e")) \
        .groupBy("label", F.round(model.surprise(F.col("e")), 1).alias("surprise")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    draft.unpersist()
    if len(bins):
        _fit_probability(model, bins)
    return context.broadcast(model)
