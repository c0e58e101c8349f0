"""How quality filters interact: what each one removes, alone and in every order."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm.exact_dedup import content_hash
from hydrolake.llm.text import cut_lineage, hint_if_small

SPACES = r"[\x20\x09-\x0D]+"
BROADCAST_ROWS = 500_000

# Copies of one text that one task compares; larger groups are dealt over several.
COPIES_PER_TASK = 10_000

# Letter of the filter that removes later copies of a text.
COPY = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of the filters that look at one text alone, by letter.

    A: under 200 words.  B: fewer than half of the words are distinct.
    C: more than 3% of the characters are capital letters.  D: holds markup
    or currency symbols.
    """
    words = F.array_remove(F.split(text, SPACES), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` (with a column ``hash``) whose text an earlier row, by id, holds too.

    A left semi join on hash, exact text and a smaller id.  Only texts whose
    hash repeats take part, and the earlier side holds one row per text.  A
    text with very many copies is dealt over several tasks, each of which
    gets that row.
    """
    repeated = docs.groupBy("hash").agg(F.min(id_col).alias("_least"), F.count("*").alias("_copies"))
    repeated = cut_lineage(
        repeated.where("_copies > 1").select(
            F.col("hash").alias("_hash"), "_least", F.ceil(F.col("_copies") / COPIES_PER_TASK).alias("_shares")
        )
    )
    found = docs.join(hint_if_small(repeated, repeated.count(), BROADCAST_ROWS), F.col("hash") == F.col("_hash"))
    first = found.groupBy("hash", text_col).agg(F.min(id_col).alias("_first"), F.first("_shares").alias("_shares"))
    first = first.select(
        F.col("hash").alias("_h"),
        F.col(text_col).alias("_t"),
        "_first",
        F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("_s"),
    )
    later = found.where(F.col(id_col) > F.col("_least"))
    later = later.withColumn("_share", F.pmod(F.xxhash64(id_col), F.col("_shares")))
    same = (F.col("hash") == F.col("_h")) & (F.col("_share") == F.col("_s")) & (F.col(text_col) == F.col("_t"))
    return later.join(first, same & (F.col("_first") < F.col(id_col)), "left_semi").select(docs.columns)


def failure_counts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
    good_col: str = "quality",
    toxic_col: str = "toxic",
) -> DataFrame:
    """How many documents fail each combination of filters.

    Columns: ``part``, ``failed`` (bit n for the n-th filter), ``documents``,
    ``good`` and ``toxic`` (those labelled 1).  Parts and combinations without
    documents are absent, so the table stays small whatever the corpus size.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text")
    ).withColumn("hash", content_hash(F.col("text")))
    filters = text_filters(F.col("text"))
    bits = sum((F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(filters.values())), F.lit(0))
    key = ["id", "part", "hash"]
    alone = slim.select(*key, bits.alias("bits"), F.lit(1).alias("rows"))
    copies = later_copies(slim, "id", "text").select(*key, F.lit(1 << len(filters)).alias("bits"), F.lit(0).alias("rows"))
    failed = alone.union(copies).groupBy(key).agg(F.bit_or("bits").alias("failed"), F.sum("rows").alias("rows"))
    marks = labels.groupBy(F.col(id_col).alias("_id")).agg(
        F.coalesce(F.max(F.col(good_col) == 1), F.lit(False)).alias("_good"),
        F.coalesce(F.max(F.col(toxic_col) == 1), F.lit(False)).alias("_toxic"),
    )
    return failed.join(marks, F.col("id") == F.col("_id"), "left").groupBy("part", "failed").agg(
        F.sum("rows").alias("documents"),
        F.coalesce(F.sum(F.when(F.col("_good"), F.col("rows"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("_toxic"), F.col("rows"))), F.lit(0)).alias("toxic"),
    )


def filter_interactions(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """What every filter removes at every place of every order.

    Returns one row per ``part`` (language; null counts as empty),
    ``filter_order`` (all orders of the letters of ``text_filters`` and
    ``COPY``) and ``step`` (from 1): documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter, but were removed
    before), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here and labelled so), and ``shapley``: what the
    step's filter removes, summed over all orders.  ``columns`` names the
    input columns as in ``failure_counts``.

    ``COPY`` fails documents whose text a document with a smaller id holds,
    removed or not.  Null texts count as empty.  Rows that repeat an id and
    text count each, and an empty table gives an empty result.
    """
    letters = [*text_filters(F.lit("")), COPY]
    steps = [
        F.struct(
            F.lit("".join(order)).alias("filter_order"),
            F.lit(place + 1).alias("step"),
            F.lit(1 << letters.index(letter)).alias("own"),
            F.lit(sum(1 << letters.index(x) for x in order[:place])).alias("before"),
        )
        for order in permutations(letters)
        for place, letter in enumerate(order)
    ]
    counts = cut_lineage(failure_counts(docs, labels, **columns))
    each = counts.select("*", F.inline(F.array(*steps)))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    still_in = F.col("failed").bitwiseAND(F.col("before")) == 0
    total = lambda number, condition: F.coalesce(F.sum(F.when(condition, F.col(number))), F.lit(0)).cast("long")
    audit = each.groupBy("part", "filter_order", "step").agg(
        total("documents", still_in & ~fails).alias("kept"),
        total("documents", still_in & fails).alias("removed"),
        total("documents", ~still_in & fails).alias("redundant"),
        total("documents", F.col("failed") == F.col("own")).alias("unique_fails"),
        total("good", still_in & fails).alias("good_lost"),
        total("toxic", still_in & fails).alias("toxic_lost"),
    )
    letter = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    return audit.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
