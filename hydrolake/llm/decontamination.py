"""Benchmark decontamination with a positional inverted index of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm.text import cut_lineage, hint_if_small, store_table, word_array

# Largest lookup table of benchmark terms or phrases that is broadcast; beyond
# it the corpus tokens are shuffled to the terms instead.
BROADCAST_ROWS = 500_000
BROADCAST_WORDS = 5_000_000  # words and item ids of a table of phrases

# Stands behind the last word of every document and is no word itself, so the
# index also holds each document's length.
END = " "


def _tokens(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per word and one END row per document, with the words around at hand."""
    words = docs.select(F.col(id_col).alias("_id"), word_array(F.col(text_col)).alias("_words"))
    return words.select("_id", "_words", F.posexplode(F.array_append("_words", F.lit(END))).alias("_pos", "_term"))


def test_phrases(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Distinct windows of ``width`` words over the items, with the items that hold them.

    An item with fewer words, but not none, is one window.
    """
    words = items.select(F.col(id_col).alias("_item"), word_array(F.col(text_col)).alias("_words")).where(
        F.size("_words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - width + 1, F.lit(1)))
    windows = words.select("_item", F.explode(F.transform(starts, lambda s: F.slice("_words", s, width))).alias("phrase"))
    return windows.groupBy("phrase").agg(F.array_sort(F.collect_set("_item")).alias("items"))


def term_counts(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often each of ``terms`` (column ``term``) occurs in the whole corpus."""
    tokens = _tokens(docs, id_col, text_col).select("_term")
    wanted = hint_if_small(terms, terms.count(), BROADCAST_ROWS)
    return tokens.join(wanted, F.col("_term") == F.col("term")).groupBy("term").agg(F.count("*").alias("occurrences"))


def build_index(
    docs: DataFrame, terms: DataFrame, context: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Postings of ``terms`` in the corpus, stored as a table in the shared folder.

    Columns: ``term``, ``id``, ``pos`` (from 0), ``around`` (the words from
    ``context`` before to ``context`` after) and ``around_pos``, the position
    of the first of them.  Each document also has one posting of ``END``
    whose position is its length.
    """
    wanted = terms.select("term").union(docs.sparkSession.createDataFrame([(END,)], "term string"))
    first = F.greatest(F.col("_pos") - context, F.lit(0))
    around = F.when(
        F.col("_term") != END, F.slice("_words", first + 1, F.col("_pos") - first + context + 1)
    )
    tokens = _tokens(docs, id_col, text_col)
    posting = [F.col("_id").alias("id"), F.col("_pos").alias("pos"), around.alias("around"), first.alias("around_pos")]
    if terms.count() < BROADCAST_ROWS:
        # The few tokens that match get their surroundings after the join, which shuffles nothing.
        postings = tokens.join(F.broadcast(wanted), F.col("_term") == F.col("term")).select("term", *posting)
    else:
        # Every token takes its surroundings along, so that no whole text is shuffled.
        cut = tokens.select("_term", *posting)
        postings = cut.join(wanted, F.col("_term") == F.col("term")).select("term", "id", "pos", "around", "around_pos")
    return store_table(postings, "postings")


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int | None = None) -> DataFrame:
    """Where phrases occur: ``id``, ``start``, ``words``, ``items`` and ``exact``.

    ``phrases`` has ``phrase``, ``items`` and the phrase's rarest word ``term``
    with its ``offset``.  The posting list of that word, moved back by the
    offset, gives the only possible starts; the other words must follow at
    their own offsets.  With ``slack``, places where all the phrase's words
    stand within ``slack`` words of the rarest one, in any order, are
    returned as well (``exact`` false); the index needs that much context.
    """
    held = phrases.agg(F.sum(F.size("phrase") + F.size("items"))).first()[0] or 0
    joined = index.where(F.col("term") != END).join(hint_if_small(phrases, held, BROADCAST_WORDS), "term")
    start = F.col("pos") - F.col("offset")
    length = F.size("phrase")
    inside = start >= F.col("around_pos")
    exact = inside & (
        F.slice("around", F.greatest(start - F.col("around_pos") + 1, F.lit(1)), length) == F.col("phrase")
    )
    if slack is None:
        return joined.where(exact).select("id", start.alias("start"), length.alias("words"), "items", F.lit(True).alias("exact"))
    lead = F.least(F.col("pos") - F.col("around_pos"), F.lit(slack))
    near = F.slice("around", F.col("pos") - F.col("around_pos") - lead + 1, lead + slack + 1)
    close = F.size(F.array_except("phrase", near)) == 0
    return joined.where(exact | close).select(
        "id", F.when(exact, start).otherwise(F.col("pos")).alias("start"), length.alias("words"), "items", exact.alias("exact")
    )


def with_rarest_term(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each phrase's rarest word in the corpus and its offset.

    Phrases with a word that the corpus lacks occur nowhere and are left out.
    """
    words = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term")).join(counts, "term", "left")
    rarest = words.groupBy("phrase").agg(
        F.min(F.struct(F.coalesce("occurrences", F.lit(0)).alias("occurrences"), "offset", "term")).alias("_r")
    )
    return phrases.join(rarest.where("_r.occurrences > 0"), "phrase").select("phrase", "items", "_r.term", "_r.offset")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 10,
    slack: int | None = None,
) -> DataFrame:
    """Words of each document that lie inside passages of the benchmark items.

    Returns per document: ``id_col``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window of ``width`` item words) and ``items`` (the sorted
    items whose windows occur).  Null and empty texts have no words, on
    either side.  Without items nothing is hit.  Rows that repeat an id are
    reported once, with the words of the longest.

    With ``slack`` the column ``near_items`` lists the items of which all
    words of a window stand within ``slack`` words of its rarest one, in
    another order or with words between them.

    The corpus is scanned twice and its texts are never shuffled: once to
    count the benchmark's words, once to store the postings of the rarest
    word of every window.
    """
    phrases = cut_lineage(test_phrases(items, item_id, item_text, width))
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    counts = cut_lineage(term_counts(docs, cut_lineage(terms), id_col, text_col))
    phrases = cut_lineage(with_rarest_term(phrases, counts))
    index = build_index(docs, phrases.select("term").distinct(), max(width - 1, slack or 0), id_col, text_col)

    every = find_phrases(index, phrases, slack)
    found = every.where("exact")
    covered = found.groupBy("id", "start").agg(F.max(F.col("start") + F.col("words")).alias("stop"))
    before = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.max("stop").over(before), F.lit(0))
    hit = covered.select("id", F.greatest(F.col("stop") - F.greatest("start", seen), F.lit(0)).alias("_new"))
    hit = hit.groupBy("id").agg(F.sum("_new").alias("n_hit"))

    def items_of(places: DataFrame, name: str) -> DataFrame:
        each = places.select("id", F.explode("items").alias("item"))
        return each.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias(name))

    held = items_of(found, "items")
    lengths = index.where(F.col("term") == END).groupBy("id").agg(F.max("pos").cast("long").alias("n_words"))
    none = F.array().cast(held.schema["items"].dataType)
    result = lengths.join(hit.join(held, "id"), "id", "left")
    near = []
    if slack is not None:
        result = result.join(items_of(every.where(~F.col("exact")), "near_items"), "id", "left")
        near = [F.coalesce("near_items", none).alias("near_items")]
    return result.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        *near,
    )


def items_digest(items: Column) -> Column:
    """SHA-256 of item ids, sorted as strings and comma-joined."""
    return F.sha2(F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ","), 256)
