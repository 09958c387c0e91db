"""Find passages of benchmark items inside documents: a set join on prefix tokens, then exact checks.

A benchmark item is cut into windows of ``window`` consecutive words (a shorter item is one window). A
window can only occur in a document that holds all of its words, so one necessary word is enough to find
every candidate: the window's rarest word over the whole collection. Documents are joined on that word
alone, its position fixes where the window would have to start, and the words there are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.llm.text import lower_ascii, stored

WINDOW_WORDS = 13
BROADCAST_BYTES = 32 << 20
_NOT_WORD = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def item_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII; NULL has none. Letter case is kept."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _NOT_WORD), "")


def _key(word: Column) -> Column:
    """Equal for all words that differ in letter case only; an exact comparison follows every match."""
    return F.xxhash64(F.lower(word))


def _blocks(table: DataFrame, row_bytes: Column) -> list[DataFrame]:
    """``table`` in parts of at most about ``BROADCAST_BYTES``, each small enough to send to every executor."""
    total = table.agg(F.sum(row_bytes)).first()[0] or 0
    n = int(total // BROADCAST_BYTES) + 1
    return [F.broadcast(table.where(F.pmod(F.xxhash64(F.col("key"), F.lit(1)), F.lit(n)) == i)) for i in range(n)]


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``passage`` (its words joined by spaces), ``length`` and ``item_ids``."""
    w = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - window + 1, F.lit(1)))
    return (
        items.select("item_id", item_words(lower_ascii(F.col("text"))).alias("words"))
        .where(F.size(w) > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice(w, i, window))).alias("part"))
        .groupBy(F.array_join("part", " ").alias("passage"), F.size("part").alias("length"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``key`` and ``offset`` of each window's rarest word by its count in ``docs``. A window with a
    word that no document holds cannot occur and is left out."""
    places = windows.select("passage", F.posexplode(F.split("passage", " ")).alias("offset", "word")).withColumn("key", _key(F.col("word")))
    vocabulary = places.select("key").distinct()
    said = docs.select(F.explode(item_words(F.col("text"))).alias("word")).select(_key(F.col("word")).alias("key"))
    counts = None
    for block in _blocks(vocabulary, F.lit(16)):
        part = said.join(block, "key").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    rarest = (
        places.join(stored(counts, "word-counts"), "key", "left")
        .groupBy("passage")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "key")).alias("rarest"))
        .where("rarest.n > 0")
        .select("passage", "rarest.key", "rarest.offset")
    )
    return windows.join(rarest, "passage")


def contaminated_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every occurrence of a window in a document.

    Returns ``doc_id``, ``text_key`` (a hash of the text, which tells documents with one id apart),
    ``n_words`` of the document, ``start`` (its first word, from 0), ``length`` and ``item_ids``.
    """
    table = stored(_with_rarest_word(item_windows(items, window), docs), "item-windows")
    size = F.length("passage") * 4 + F.size("item_ids") * 16 + 64
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), item_words(F.col("text")).alias("words"))
    each = words.select("*", F.posexplode("words").alias("pos", "word"))
    found = None
    start = F.col("pos") - F.col("offset")
    for block in _blocks(table, size):
        inside = (start >= 0) & (start + F.col("length") <= F.size("words"))
        same = lower_ascii(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")) == F.col("passage")
        part = each.join(block, (_key(each["word"]) == block["key"]) & inside & same).select(
            "doc_id", "text_key", F.size("words").alias("n_words"), start.alias("start"), "length", "item_ids"
        )
        found = part if found is None else found.unionByName(part)
    return found


def hits_by_document(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document that holds a window: ``n_words``, ``n_hit`` (its words inside any occurrence)
    and ``item_ids`` (sorted as text)."""
    spans = contaminated_spans(docs, items, window)
    key = ("doc_id", "text_key", "n_words")
    spans = spans.groupBy(*key, "start", "length").agg(F.first("item_ids").alias("item_ids"))
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(earlier), F.lit(0))))
    return (
        spans.withColumn("covered", covered)
        .groupBy(*key)
        .agg(F.sum("covered").cast("long").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
        .withColumn("item_ids", F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))))
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document's overlap with the benchmark items.

    One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored), with ``n_words``,
    ``n_hit``, ``item_ids`` and ``contaminated``. A NULL or wordless text has no words and is clean;
    items without words match nothing; repeated rows each get the same answer; items with a NULL id count
    as hits but are not listed.
    """
    hits = hits_by_document(docs, items, window).drop("n_words").withColumnsRenamed({"doc_id": "_doc", "text_key": "_text"})
    every = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(item_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return every.join(hits, (every["text_key"] == hits["_text"]) & every["doc_id"].eqNullSafe(hits["_doc"]), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that :func:`contamination_report` calls contaminated, all columns kept."""
    hits = hits_by_document(docs, items, window).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    bad = hits.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"))
    return docs.join(bad, (F.xxhash64(docs["text"]) == bad["_text"]) & docs["doc_id"].eqNullSafe(bad["_doc"]), "left_anti")
