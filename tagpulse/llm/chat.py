"""Conversations as training text, with parts of several types.

A message consists of typed parts. A visitor turns each part into text: an
image, audio clip or document becomes a placeholder in its place, its address
goes to the list of attachments in the same order, and the tokens that a
model will spend on it are added up. Turns are marked with control strings.
Where a text itself contains one, a backslash goes before it, so a text can
never end its own turn and every text can be read back unchanged. Placeholders
and marks start a line, out of reach of a backslash at the end of a text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The type of the ``parts`` column.
PARTS = ("array<struct<kind: string, text: string, uri: string, width: int, height: int, "
         "seconds: double, pages: int>>")
CONTROL = r"(</?turn|<image>|<audio>|<document>)"
END = "\n</turn>\n"
#: The speaker whose words the model learns to say.
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


class Visitor:
    """What each type of part becomes; subclasses may change any of it.

    Every method takes the part and returns its text, its attachment (null:
    none) and the tokens that the placeholder expands to. A part of another
    kind counts as text. Parts without an attachment are escaped later, after
    neighbours were joined, so that no control string can be put together from parts.
    """

    #: Pixels along the side of the square that makes one token.
    patch = 28
    tokens_per_second = 25
    tokens_per_page = 1000

    def visit(self, part: Column) -> Column:
        kind = part["kind"]
        return F.when(kind == "image", self.image(part)).when(kind == "audio", self.audio(part)) \
            .when(kind == "document", self.document(part)).otherwise(self.text(part))

    @staticmethod
    def flat(text: Column, uri: Column, tokens: Column) -> Column:
        return F.struct(text.alias("text"), uri.alias("uri"), F.coalesce(tokens.cast("bigint"), F.lit(0)).alias("tokens"))

    def text(self, part: Column) -> Column:
        return self.flat(F.coalesce(part["text"], F.lit("")), F.lit(None).cast("string"), F.lit(0))

    def image(self, part: Column) -> Column:
        tokens = F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)
        return self.flat(F.lit("\n<image>"), F.coalesce(part["uri"], F.lit("")), tokens)

    def audio(self, part: Column) -> Column:
        return self.flat(F.lit("\n<audio>"), F.coalesce(part["uri"], F.lit("")), F.ceil(part["seconds"] * self.tokens_per_second))

    def document(self, part: Column) -> Column:
        return self.flat(F.lit("\n<document>"), F.coalesce(part["uri"], F.lit("")), part["pages"] * self.tokens_per_page)


def text_parts(text: str) -> Column:
    """Column ``text`` as messages of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"))).cast("array<struct<kind: string, text: string>>")


def format_chats(turns: DataFrame, visitor: Visitor | None = None) -> DataFrame:
    """One row per conversation from one row per turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (:data:`PARTS`;
    fields that no part needs may be missing). The result has ``formatted``,
    the whole text; ``loss``, the places in it (``start`` and ``length`` in
    characters) that the model learns; ``attachments``; and
    ``expanded_tokens``. Turns are ordered by number, then role and text, so
    repeated rows are turns of their own. Null roles and parts are empty. A
    conversation is one training example and has to fit in one row.
    """
    visitor = visitor or Visitor()
    have = {field.name for field in turns.schema["parts"].dataType.elementType.fields}
    wanted = [field.split(":") for field in PARTS[len("array<struct<"):-2].split(", ")]
    full = F.transform(F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType)), lambda part: F.struct(*(
        (part[name] if name in have else F.lit(None)).cast(kind.strip()).alias(name) for name, kind in wanted)))
    role = F.coalesce("role", F.lit(""))
    flat = turns.select("conv_id", "turn", role.alias("role"), F.transform(full, visitor.visit).alias("flat"))
    no_text = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    body = F.aggregate("flat", no_text, lambda so_far, x: F.when(x["uri"].isNull(), F.struct(
        so_far["done"].alias("done"), F.concat(so_far["open"], x["text"]).alias("open"))).otherwise(F.struct(
            F.concat(so_far["done"], escaped(so_far["open"]), x["text"]).alias("done"), F.lit("").alias("open"))),
        lambda all_parts: F.concat(all_parts["done"], escaped(all_parts["open"])))
    made = flat.select(
        "conv_id", "turn", "role", body.alias("body"), F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n")).alias("head"),
        F.filter(F.transform("flat", lambda x: x["uri"]), lambda x: x.isNotNull()).alias("uris"),
        F.aggregate("flat", F.lit(0).cast("bigint"), lambda total, x: total + x["tokens"]).alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    placed = made.select("*", F.row_number().over(order).alias("place"), (F.sum(size).over(
        order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"))
    rows = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.concat("head", "body", F.lit(END)).alias("text"), "start", F.length("body").cast("bigint").alias("length"),
        (F.col("role") == LEARNED).alias("learned"), "uris", "tokens"))).alias("rows"))
    return rows.select(
        "conv_id", F.array_join(F.transform("rows", lambda x: x["text"]), "").alias("formatted"),
        F.transform(F.filter("rows", lambda x: x["learned"]), lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("loss"),
        F.flatten(F.transform("rows", lambda x: x["uris"])).alias("attachments"),
        F.aggregate("rows", F.lit(0).cast("bigint"), lambda total, x: total + x["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: str) -> Column:
    """Column of the turns (``role`` and ``text``) that a formatted conversation consists of."""
    pieces = F.filter(F.split(formatted, END), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        F.url_decode(F.substring_index(F.substring(x, F.lit(7), F.length(x)), ">\n", 1)).alias("role"),
        unescaped(F.substring(x, F.locate(">\n", x) + 2, F.length(x))).alias("text")))


def learned_text(formatted: str, loss: str) -> Column:
    """Column of all text under the loss mask, as it was before formatting."""
    escape = re.compile(r"\\" + CONTROL)

    @F.arrow_udf("string")
    def masked(texts: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array(["".join(escape.sub(r"\1", text[x["start"]: x["start"] + x["length"]]) for x in spans)
                         for text, spans in zip(texts.to_pylist(), places.to_pylist())], pa.string())

    return masked(formatted, loss)
