"""Clean, deduplicate, decontaminate and mix a corpus, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm import decontamination, exact_dedup, mixing, simhash, toxicity
from hydrolake.llm.jobs import MAX_EPOCHS, toxicity_training_labels
from hydrolake.llm.text import cut_lineage, rows_without, store_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(docs, toxicity_training_labels(labels))
    # Columns keep their place under other names, as the scores would replace some.
    numbered = docs.toDF(*(f"_{n}" for n in range(len(docs.columns))))
    scored = toxicity.with_toxicity(numbered, model, text_col=f"_{docs.columns.index('text')}")
    return scored.where("predicted = 0").select(numbered.columns).toDF(*docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a 64-bit hash of doc_id and text, since texts may share a doc_id."""
    return docs.withColumn("_row", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of identical texts, with the largest doc_id.

    A row delivered several times stays once; another text under the doc_id
    of a copy stays.
    """
    key = ["doc_id", "_digest"]
    copies = exact_dedup.exact_duplicates(docs, keep="largest").withColumnRenamed("text_sha256", "_digest")
    groups = cut_lineage(copies.where("group_size > 1"))
    repeated = cut_lineage(groups.where("kept").groupBy(key).count().where("count > 1").select(key))
    marked = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    left = rows_without(marked, groups.where("not kept").select(key).union(repeated), key)
    once = marked.join(repeated, key, "left_semi").dropDuplicates(key)
    return left.unionByName(once).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id."""
    keyed = with_row_key(docs)
    near = simhash.near_duplicates(keyed, id_col="_row").select("_row", "component_id")
    members = cut_lineage(near.join(keyed.select("_row", "doc_id"), "_row"))
    stay = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("_first")).select("_first._row")
    return rows_without(keyed, members.join(stay, "_row", "left_anti"), "_row").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    keyed = with_row_key(docs)
    found = decontamination.contamination(keyed, items, id_col="_row").where("n_hit > 0")
    return rows_without(keyed, found, "_row").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, with their place in the training order."""
    return mixing.mix_sources(docs, max_epochs=MAX_EPOCHS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before it stored."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store_table(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
