"""Rebuild conversations from quotations: link each reply to the message it quotes, then drop the quotes.

Mail-like messages repeat what they answer with quote marks at the start of each line, one mark per level.
The words quoted at the first level are the parent's own words, or some of them, or those of several
messages. So all of them together and each sentence, pair of sentences and line are looked up by a hash, with
spacing and letter case evened out, among those of every message; the one with the most matched text is the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.text import number_rows, stored

#: Quote marks at the start of a line, each with optional blanks around it.
_MARKS = "^((?:[ \\t]{0,3}>)+)"
#: Letters of the shortest part of a text that can tell whose it is.
MIN_PART = 16


def quote_lines(text: Column) -> Column:
    """The lines of a text as structs of ``level`` (0: the author's own) and ``line`` without its marks."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\\r?\\n"),
        lambda x: F.struct(F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 1), "[^>]", "")).alias("level"), F.regexp_replace(x, _MARKS + " ?", "").alias("line")),
    )


def _plain(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, "[\\s\\p{Punct}]+", ""))


def _key(plain: Column) -> Column:
    return F.struct(F.xxhash64(plain).alias("h"), F.length(plain).alias("n"))


def passage_key(lines: Column) -> Column:
    """A hash of lines that ignores letter case, punctuation marks and spacing; NULL if no word is left."""
    plain = _plain(F.array_join(lines, " "))
    return F.when(F.length(plain) > 0, _key(plain))


def with_parts(parsed: DataFrame, level: int, name: str) -> DataFrame:
    """Add ``name``: keys of the sentences, neighbouring sentences and lines at ``level`` of ``lines``.

    Blank lines and lines of other levels end a sentence, line breaks alone do not, for mail programs move them.
    """
    text = F.array_join(F.transform("lines", lambda x: F.when(x["level"] == level, x["line"]).otherwise("")), "\n")
    sentences = F.filter(F.transform(F.split(text, "\\n\\s*\\n|(?<=[.!?])\\s+"), _plain), lambda x: F.length(x) > 0)
    found = parsed.withColumn("_sentences", sentences).withColumn("_lines", F.transform(F.split(text, "\n"), _plain))
    pairs = F.transform("_sentences", lambda x, i: F.concat(x, F.coalesce(F.get("_sentences", i + 1), F.lit(""))))
    long = F.filter(F.array_distinct(F.concat("_sentences", pairs, "_lines")), lambda x: F.length(x) >= MIN_PART)
    return found.withColumn(name, F.transform(long, _key)).drop("_sentences", "_lines")


def _at_level(lines: Column, level: int) -> Column:
    return F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"])


def parsed_messages(messages: DataFrame) -> DataFrame:
    """``message_id``, ``sent``, ``own_text`` and, for linking, the hashes of the author's words
    (``own_key``) and of the quoted ones by level (``quoted_keys``, level 1 first), and those of the parts
    of the author's words (``own_parts``) and of the ones quoted at level 1 (``quoted_parts``)."""
    parsed = messages.select("message_id", "sent", quote_lines(F.col("text")).alias("lines"))
    parsed = with_parts(with_parts(parsed, 0, "own_parts"), 1, "quoted_parts")
    depth = F.array_max(F.transform("lines", lambda x: x["level"]))
    quoted = F.transform(
        F.sequence(F.lit(1), F.greatest(depth, F.lit(1))),
        lambda k: passage_key(F.transform(F.filter("lines", lambda x: x["level"] == k), lambda x: x["line"])),
    )
    own = _at_level(F.col("lines"), 0)
    return parsed.select(
        "message_id",
        "sent",
        F.btrim(F.array_join(own, "\n"), F.lit(" \n\t\r")).alias("own_text"),
        passage_key(own).alias("own_key"),
        F.when(depth > 0, quoted).otherwise(F.array().cast("array<struct<h:bigint,n:int>>")).alias("quoted_keys"),
        "own_parts",
        "quoted_parts",
    )


def _roots(parents: DataFrame) -> DataFrame:
    """(``message_id``, ``root_id``, ``depth``) by following parents, twice as far in each round; messages
    whose root is found take no further part."""
    first = F.col("parent_id").isNull()
    now = stored(parents.select("message_id", F.coalesce("parent_id", "message_id").alias("up"), F.when(first, 0).otherwise(1).alias("depth"), first.alias("done")), "ancestors")
    while now.where("not done").limit(1).count():
        higher = now.select(F.col("message_id").alias("_id"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("done").alias("_done"))
        moved = now.where("not done").join(higher, F.col("up") == F.col("_id"))
        moved = moved.select("message_id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_done").alias("done"))
        now = stored(now.where("done").unionByName(moved), "ancestors")
    return now.select("message_id", F.col("up").alias("root_id"), "depth")


def conversations(messages: DataFrame) -> DataFrame:
    """Every message with its parent, conversation and place in it, its text without quotations.

    ``messages`` has ``message_id`` (unique), ``sent`` (a number or time that orders them) and ``text``;
    other columns are ignored. Returns ``message_id``, ``parent_id`` (NULL for the first of a
    conversation), ``conversation_id`` (the first message's id), ``depth``, ``position`` (from 0: replies
    follow what they answer, and equal depths follow ``sent``), ``quote_levels`` and ``text``.

    The parent is the message with the most of the text quoted at level 1 among its own words. Where several
    said the same, that counts for the one that itself quotes the words at level 2; of these, the earliest. A
    part of a text counts less the more messages have it, and not at all if they are more than its letters:
    greetings and signatures name no parent. It must have been sent before the reply. A message without quotations, or whose quotation nobody sent, begins a conversation. NULL and
    blank texts neither quote nor can be quoted. Rows with a NULL id are left out, for nothing could name
    them; of repeated ids the earliest counts.
    """
    first = messages.where("message_id is not null").groupBy("message_id").agg(F.min(F.struct("sent", "text")).alias("m"))
    parsed = stored(parsed_messages(first.select("message_id", "m.sent", "m.text")), "parsed-messages")
    context = lambda k: F.coalesce(F.get("quoted_keys", F.lit(k))["h"], F.lit(0).cast("long"))
    pieces = lambda whole, parts: F.explode(
        F.concat(
            F.when(whole.isNotNull(), F.array(F.struct(whole["h"].alias("h"), whole["n"].alias("n"), F.lit(True).alias("whole")))).otherwise(F.array()),
            F.transform(parts, lambda x: F.struct(x["h"].alias("h"), x["n"].alias("n"), F.lit(False).alias("whole"))),
        )
    )
    said = parsed.select(pieces(F.col("own_key"), F.col("own_parts")).alias("p"), context(0).alias("before"), F.struct("sent", "message_id").alias("origin"))
    origins = said.groupBy(F.col("p.h").alias("said"), F.col("p.whole").alias("all"), "before").agg(F.min("origin").alias("origin"), F.count(F.lit(1)).alias("sayers"))
    origins = stored(origins, "said-passages")
    anywhere = origins.groupBy(F.col("said").alias("said_any"), F.col("all").alias("all_any")).agg(F.min("origin").alias("origin_any"), F.sum("sayers").alias("sayers_any"))
    asked = parsed.where(F.size("quoted_keys") > 0).select("message_id", "sent", context(1).alias("ask_before"), pieces(F.get("quoted_keys", F.lit(0)), F.col("quoted_parts")).alias("p"))
    asked = asked.select("message_id", "sent", "ask_before", "p.*")
    found = (
        asked.join(anywhere, (asked["h"] == anywhere["said_any"]) & (asked["whole"] == anywhere["all_any"]))
        .join(origins, (asked["h"] == origins["said"]) & (asked["whole"] == origins["all"]) & (asked["ask_before"] == origins["before"]), "left")
        .select("message_id", "sent", "whole", "n", F.coalesce("origin", "origin_any").alias("found"), F.coalesce("sayers", "sayers_any").alias("sayers"))
        .where(F.struct("found.sent", "found.message_id") < F.struct("sent", "message_id"))
        .where("whole or n >= sayers")
    )
    matched = found.groupBy("message_id", "found").agg(F.sum(F.when(F.col("whole"), F.col("n")).otherwise(F.col("n") / F.col("sayers"))).alias("text"))
    best = matched.groupBy(F.col("message_id").alias("_id")).agg(F.min(F.struct((-F.col("text")).alias("less"), "found")).alias("best"))
    parents = stored(
        parsed.join(best, parsed["message_id"] == best["_id"], "left").select(
            "message_id", "sent", F.col("best.found.message_id").alias("parent_id"), F.size("quoted_keys").alias("quote_levels"), F.col("own_text").alias("text")
        ),
        "linked-messages",
    )
    placed = parents.join(_roots(parents), "message_id").withColumnRenamed("root_id", "conversation_id")
    return number_rows(placed, "conversation_id", ["depth", "sent", "message_id"], "position").select(
        "message_id", "parent_id", "conversation_id", "depth", "position", "quote_levels", "text"
    )
