"""Credentials in texts, told apart from widely copied examples by who else has them.

Every value that looks like a secret is hashed, and the distinct repositories
and owners that hold it are counted over the whole corpus. A value that
several owners have is an example that people copy; a random-looking value
that only one or two have may open something. The counts also bring values to
light that no keyword gives away: a bare token counts if it looks random and
belongs to few owners, or if someone has assigned the same value to a secret.

Everything runs as built-in Spark expressions. Texts are searched once and
not shuffled; values leave their text only as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.joins import broadcast_if_small
from tagpulse.session import checkpoint_root

#: Kinds of findings in order of rank: pattern, group that holds the value, and least length of that group.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "bare": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}", 0, 20),
}
#: The kinds that their form alone gives away.
KEYED = ("assign", "access", "hex")

#: A value held by more owners or repositories is an example.
MAX_OWNERS, MAX_REPOSITORIES = 2, 8
#: Random-looking values change between letters and digits at least so often, and are no longer than this.
MIN_TURNS, MAX_LENGTH = 4, 200
UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"


def _looks_random(value: Column) -> Column:
    turns = F.regexp_count(value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"))
    return (F.length(value).between(20, MAX_LENGTH)) & (turns >= MIN_TURNS) & ~F.rlike(value, F.lit(UUID))


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind in order, each with the number of characters since the one before."""
    pattern, group, least = KINDS[kind]
    every = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
    listed = F.transform(every, lambda x, i: F.struct(
        F.lit(list(KINDS).index(kind)).alias("kind"), i.alias("at"), F.length(x["0"]).alias("gap"), F.length(x["1"]).alias("size"),
        F.when(F.length(x["2"]) >= least, F.sha2(x["2"], 256)).alias("value"), _looks_random(x["2"]).alias("random")))
    return F.when(F.rlike(text, F.lit(pattern)), listed).otherwise(F.array())


def find_secrets(docs: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``findings``, by start, then kind in the order of KINDS.

    A finding has ``kind``, ``start`` and ``end`` (characters from 0, end
    exclusive), ``value_sha256``, ``n_repositories``, ``n_owners`` and
    ``verdict``: ``example`` (widely copied), ``live`` (random-looking, few
    owners) or ``weak``. Keyed findings are always listed; bare tokens only where they
    overlap none of them and are live or assigned to a secret elsewhere.

    Null and empty texts have no findings. Repeated rows each have theirs. Rows
    without an owner or repository share an unnamed one.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col)
    marked = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(repository, F.lit("")).alias("repository"),
        F.coalesce(owner, F.lit("")).alias("owner"), F.concat(*(_matches(text, kind) for kind in KINDS)).alias("matches")).checkpoint()

    # Where each match stands follows from the sizes of all before it.
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    spans = marked.filter(F.size("matches") > 0).select("row", "repository", "owner", F.inline("matches")) \
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)) \
        .filter("value is not null").withColumn("start", F.col("end") - F.col("size")) \
        .select("row", "repository", "owner", "kind", "start", "end", "value", "random")

    n_keyed = len(KEYED)
    owned = spans.groupBy("value", "owner", "repository").agg(F.min("kind").alias("kind")) \
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"), F.min("kind").alias("kind")) \
        .groupBy("value").agg(F.sum("repositories").alias("n_repositories"), F.count("*").alias("n_owners"), (F.min("kind") == 0).alias("assigned"))

    # A bare token goes if a keyed finding starts before its end and ends after its start.
    before = Window.partitionBy("row").orderBy("start", "kind")
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))
    keyed = F.col("kind") < n_keyed
    covered = (F.coalesce(F.max(F.when(keyed, F.col("end"))).over(before), F.lit(-1)) > F.col("start")) \
        | (F.coalesce(F.min(F.when(keyed, F.col("start"))).over(after), F.col("end")) < F.col("end"))
    copied = (F.col("n_owners") > MAX_OWNERS) | (F.col("n_repositories") > MAX_REPOSITORIES)
    judged = spans.withColumn("covered", covered).filter(keyed | ~F.col("covered")) \
        .join(broadcast_if_small(owned), "value") \
        .withColumn("verdict", F.when(copied, "example").when(F.col("random"), "live").otherwise("weak")) \
        .filter(keyed | (F.col("verdict") == "live") | (F.col("assigned") & ~copied))
    finding = F.struct("start", "kind", "end", "value", "n_repositories", "n_owners", "verdict")
    by_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(finding)).alias("found"))
    names = F.array(*map(F.lit, KINDS))
    findings = F.transform(F.coalesce("found", F.array()), lambda x: F.struct(
        F.get(names, x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value_sha256"),
        x["n_repositories"].alias("n_repositories"), x["n_owners"].alias("n_owners"), x["verdict"].alias("verdict")))
    return marked.select("row", "id").join(by_row, "row", "left").select(F.col("id").alias(id_col), findings.alias("findings"))
