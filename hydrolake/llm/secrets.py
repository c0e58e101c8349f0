"""Secret scan: credential-like spans, weighed by how widely each value is copied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm.text import cut_lineage

# Pattern, capturing group that holds the credential, and its least length.
KINDS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}


def _pieces(text: Column, kind: str) -> Column:
    """A text cut at the matches of one kind: the length before each match, its own length and its value.

    The last piece is the text behind the last match, without a length of its own.
    """
    pattern, group, _ = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    cut = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"),
        F.transform(whole, F.length).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    return F.when(text.rlike(pattern), cut)


def text_pieces(text: Column) -> Column:
    """One entry per kind of credential that a text holds, with the text cut at its matches; null has none."""
    kinds = [
        F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), F.lit(least).alias("least"), _pieces(text, kind).alias("pieces"))
        for rank, (kind, (_, _, least)) in enumerate(KINDS.items())
    ]
    return F.filter(F.array(*kinds), lambda k: k["pieces"].isNotNull())


def placed_spans(rows: DataFrame, row_col: str, pieces_col: str) -> DataFrame:
    """The credential-like spans that ``text_pieces`` cut out, one row each.

    Columns: ``row_col``, ``kind``, ``rank`` (of the kind), ``start``,
    ``stop`` (exclusive) and ``value``.  Matches are leftmost and
    non-overlapping per kind.  Positions count code points and are running
    sums over the pieces, so very many spans take no longer per span.
    """
    kinds = rows.select(row_col, F.inline(pieces_col))
    pieces = kinds.select(row_col, "kind", "rank", "least", F.posexplode("pieces").alias("place", "piece"))
    so_far = Window.partitionBy(row_col, "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("piece.gap") + F.coalesce("piece.hit", F.lit(0))).over(so_far)
    placed = pieces.withColumn("stop", stop).where(F.length("piece.value") >= F.col("least"))
    return placed.select(
        row_col, "kind", "rank", (F.col("stop") - F.col("piece.hit")).alias("start"), "stop", F.col("piece.value").alias("value")
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    shared_owners: int = 3,
    least_characters: int = 8,
) -> DataFrame:
    """Find credentials and separate widely copied examples from live-looking ones.

    Returns per input row: ``id_col``, ``spans`` (array of kind, start, stop
    and value hash) with, per span, ``repositories`` and ``owners``: how many
    distinct ones hold the same value anywhere in the corpus, and ``live``:
    fewer than ``shared_owners`` owners hold it and it has at least
    ``least_characters`` different characters.  Rows without spans get an
    empty array, and an empty table an empty result.  A null owner counts as
    no owner.  Rows that repeat an id keep their own spans.

    The texts are scanned once; what is shuffled are the candidates.
    Distinct owners are counted after merging equal (value, owner) pairs in
    each task, and the counts are stored before they are joined, so adaptive
    execution can split the join where one value stands in a third of all
    documents.
    """
    rows = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("_row"),
            F.col(id_col).alias("_id"),
            F.col(repository).alias("_repository"),
            F.col(owner).alias("_owner"),
            text_pieces(F.col(text_col)).alias("_pieces"),
        )
    )
    spans = placed_spans(rows, "_row", "_pieces").withColumn("value_hash", F.md5(F.col("value").cast("binary")))
    spans = cut_lineage(spans.withColumn("characters", F.size(F.array_distinct(F.split("value", "")))).drop("value"))
    held = spans.select("_row", "value_hash").join(rows.select("_row", "_repository", "_owner"), "_row")

    def holders(of: str, name: str) -> DataFrame:
        pairs = held.groupBy("value_hash", of).agg(F.lit(1).alias("_one"))
        return pairs.groupBy("value_hash").agg(F.count(of).alias(name))

    counts = cut_lineage(holders("_owner", "owners").join(holders("_repository", "repositories"), "value_hash"))
    live = (F.col("owners") < shared_owners) & (F.col("characters") >= least_characters)
    span = F.struct("start", "rank", "stop", "kind", "value_hash", "repositories", "owners", live.alias("live"))
    weighed = spans.join(counts, "value_hash").groupBy("_row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return rows.select("_row", "_id").join(weighed, "_row", "left").select(
        F.col("_id").alias(id_col),
        F.coalesce("spans", F.array().cast(weighed.schema["spans"].dataType)).alias("spans"),
    )
