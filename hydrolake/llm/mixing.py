"""Temperature mixing: how often each source is read, and which documents that takes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm.text import cut_lineage, hint_if_small

BROADCAST_ROWS = 500_000
CANDIDATES = 32  # exponents tried in one pass over the sources
PASSES = 6


def estimated_tokens(text: Column) -> Column:
    """Four bytes of text count as one token, and every document as one at least."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1))


def source_totals(docs: DataFrame, source: Column, tokens: Column) -> DataFrame:
    """Tokens and token share of each source; documents without one form a source of their own."""
    totals = docs.groupBy(source.alias("_source")).agg(F.sum(tokens).alias("_total"))
    everything = totals.agg(F.sum("_total").alias("_all"))
    return cut_lineage(totals.crossJoin(F.broadcast(everything)).withColumn("_share", F.col("_total") / F.col("_all")))


def find_exponent(totals: DataFrame, target_entropy: float | None, max_epochs: float | None) -> float:
    """The exponent of the shares, between 0 (all sources alike) and 1 (as they are).

    With ``target_entropy`` (nats) the weights' entropy reaches it, or 1 is
    returned when the shares already have more.  With ``max_epochs`` no source
    is read more than that many times as often as the largest one.  With both,
    the larger exponent holds, which keeps the repetition limit.  Both
    measures fall as the exponent grows, so the bracket shrinks around the
    crossing, by ``CANDIDATES`` in each pass over the sources.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / CANDIDATES
        tried = [low + step * n for n in range(CANDIDATES)]
        sums = []
        for n, x in enumerate(tried):
            power = F.pow("_share", F.lit(x))
            sums += [F.sum(power).alias(f"z{n}"), F.sum(power * x * F.log("_share")).alias(f"l{n}")]
        row = totals.agg(*sums, F.min("_share").alias("least"), F.max("_share").alias("most")).first()
        if row["least"] is None:
            return 1.0
        above = []
        for n, x in enumerate(tried):
            entropy = math.log(row[f"z{n}"]) - row[f"l{n}"] / row[f"z{n}"]
            repeated = (row["most"] / row["least"]) ** (1 - x)
            above.append(
                (target_entropy is not None and entropy > target_entropy)
                or (max_epochs is not None and repeated > max_epochs)
            )
        if not above[0]:
            return low
        last = max(n for n, over in enumerate(above) if over)
        low, high = tried[last], min(tried[last] + step, high)
    return high


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    tokens: Column | None = None,
    target_entropy: float | None = None,
    max_epochs: float | None = None,
    budget_tokens: int | None = None,
    block_tokens: int = 2_000_000,
) -> DataFrame:
    """Repeat or cut sources so that their tokens follow tempered weights.

    A source's weight is its token share raised to an exponent and normalised.
    ``budget_tokens`` is shared out by weight; without it the budget is the
    smallest that still reads every source whole, so nothing is left out.
    Returns the rows of ``docs`` as often as they are read, with ``block`` and
    ``rank``, the training order, and ``epoch``, how often the row was read
    before.  ``tokens`` may give real counts instead of the estimate.  Input
    columns of those names are replaced.  A null source is a source; null and
    empty texts count one token.

    The budget is cut into blocks of about ``block_tokens``, and every source
    spreads its reads evenly over all of them, so the weights hold all along
    the order.  A source is read in a new random order in every epoch, one
    epoch after the other.  Whole epochs need no shuffle.  The last, partial
    one is dealt into parts by a hash; whole parts are read until the budget
    ends inside one, and only that part's documents are put in order, so no
    task holds a whole source.
    """
    docs = docs.drop("epoch", "block", "rank")
    columns = docs.columns
    source = F.col(source_col)
    count = estimated_tokens(F.col(text_col)) if tokens is None else tokens
    totals = source_totals(docs, source, count)
    exponent = find_exponent(totals, target_entropy, max_epochs)
    raised = F.pow("_share", F.lit(exponent))
    over_all = totals.agg(F.sum(raised).alias("_z"), F.max(F.col("_total") / raised).alias("_most"))
    weight = raised / F.col("_z")
    budget = F.lit(budget_tokens) if budget_tokens is not None else F.col("_most") * F.col("_z")
    # The largest source's budget is its total up to rounding; one part in a billion absorbs that.
    share = F.floor(weight * budget * (1 + 1e-9)).cast("long")
    plan = totals.crossJoin(F.broadcast(over_all)).select(
        "_source",
        "_total",
        F.greatest(share, F.lit(1)).alias("_reads"),
        F.floor(share / F.col("_total")).cast("int").alias("_whole"),
        (share % F.col("_total")).alias("_left"),
        F.ceil(F.col("_total") / block_tokens).cast("long").alias("_parts"),
        F.greatest(F.ceil(budget / block_tokens), F.lit(1)).cast("long").alias("_blocks"),
    )
    plan = cut_lineage(plan)
    rows = plan.count()
    planned = docs.withColumn("_tokens", count).join(
        hint_if_small(plan, rows, BROADCAST_ROWS), source.eqNullSafe(F.col("_source"))
    )
    planned = planned.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_whole"))))
    planned = planned.withColumn("rank", F.xxhash64(id_col, "epoch"))
    # Where in its epoch a row is read, from 0 to 1.
    planned = planned.withColumn("_place", F.shiftrightunsigned(F.xxhash64("rank"), 11) / F.lit(float(1 << 53)))

    def in_order(read: DataFrame, tokens_before: Column) -> DataFrame:
        """The rows with their block, by the tokens their source gives before them in the same epoch."""
        done = (F.col("epoch") * F.col("_total") + tokens_before) / F.col("_reads")
        block = F.least(F.floor(done * F.col("_blocks")), F.col("_blocks") - 1)
        return read.withColumn("block", block).select(*columns, "epoch", "block", "rank")

    whole = in_order(planned.where(F.col("epoch") < F.col("_whole")), F.col("_place") * F.col("_total"))

    # The partial epoch: running totals over parts say where the budget ends.
    partial = planned.where((F.col("epoch") == F.col("_whole")) & (F.col("_left") > 0))
    partial = partial.withColumn("_part", F.floor(F.col("_place") * F.col("_parts")))
    parts = partial.groupBy("_source", "_part", "_left").agg(F.sum("_tokens").alias("_in_part"))
    running = F.sum("_in_part").over(Window.partitionBy("_source").orderBy("_part"))
    ends = parts.withColumn("_before", running - F.col("_in_part")).where("_before < _left")
    ends = cut_lineage(ends.select(F.col("_source").alias("_s"), F.col("_part").alias("_p"), "_before", "_in_part"))
    reached = partial.join(
        hint_if_small(ends, ends.count(), BROADCAST_ROWS),
        F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")),
    )
    fits = F.col("_before") + F.col("_in_part") <= F.col("_left")
    inside = Window.partitionBy("_source", "_part").orderBy("_place", id_col).rowsBetween(Window.unboundedPreceding, 0)
    cut = reached.where(~fits).withColumn("_read", F.col("_before") + F.sum("_tokens").over(inside))
    into_part = F.col("_place") * F.col("_parts") - F.col("_part")
    return (
        whole.unionByName(in_order(reached.where(fits), F.col("_before") + into_part * F.col("_in_part")))
        .unionByName(in_order(cut.where("_read <= _left"), F.col("_read") - F.col("_tokens")))
    )
