"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.text import broadcast_value, text_slices
from hydrolake.session import ship_package

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
GRAMS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, per n-gram bucket, the log-probability under each of them."""

    languages: list[str]
    log_probability: np.ndarray  # buckets x languages
    log_prior: np.ndarray


def ngram_buckets(texts: list[str], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the hashed n-grams of all texts in a row and how many each text has.

    White space of any length is one blank, and a blank also stands before
    and after each text, so word edges count.  Every text has at least one
    n-gram of each length.
    """
    lines = [f" {' '.join(t.lower().split())} ".ljust(max(ORDERS)) for t in texts]
    points = np.frombuffer("".join(lines).encode("utf-32-le"), dtype="<u4")
    sizes = np.array([len(x) for x in lines])
    ends = np.cumsum(sizes)
    for n in ORDERS:
        mixed = np.full(len(points) - n + 1, n, dtype=np.uint32)
        for k in range(n):
            mixed = (mixed ^ points[k : k + len(mixed)]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        inside = np.ones(len(points), dtype=bool)
        for k in range(1, n):
            inside[ends - k] = False
        yield (mixed % np.uint32(buckets))[inside[: len(mixed)]], sizes - (n - 1)


def add_scores(total: np.ndarray, log_probability: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> None:
    """Add to each text's row of ``total`` the log-probabilities of its n-grams, which lie end to end."""
    ends = np.cumsum(sizes)
    for start in range(0, len(grams), GRAMS_AT_ONCE):
        part = log_probability[grams[start : start + GRAMS_AT_ONCE]]
        first, last = np.searchsorted(ends, [start, start + len(part) - 1], side="right")
        begins = np.concatenate(([0], ends[first:last] - start))
        total[first : last + 1] += np.add.reduceat(part, begins, axis=0, dtype=np.float64)


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 1500,
    buckets: int = 1 << 16,
) -> LanguageModel:
    """Fit the model on about ``texts_per_language`` whole texts of each language.

    The sample is drawn by a hash of the id, so it is the same on every run.
    Rows without text or language teach nothing; without any other row the
    model knows no language and calls every text ``und``.  The n-gram table
    has ``buckets`` rows and a column per language, and is all the driver holds.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.zeros((buckets, 1), dtype=np.float32), np.zeros(1))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))])
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < share[F.col(lang_col)] * 1_000_003
    place = {k: n for n, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(languages) * buckets, dtype=np.int64)
        for part, texts in text_slices(batches, "text"):
            label = np.array([place[k] for k in part.column("lang").to_pylist()])
            for grams, sizes in ngram_buckets(texts, buckets):
                seen += np.bincount(np.repeat(label, sizes) * buckets + grams, minlength=len(seen))
        cell = np.flatnonzero(seen)
        for at in range(0, len(cell), 100_000):
            some = cell[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["cell", "n"])

    sample = known.where(drawn).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    cells = sample.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * buckets)
    counts[cells["cell"].to_numpy(dtype=np.int64)] = cells["n"]
    counts = counts.reshape(len(languages), buckets) + 0.1
    total = np.array([sizes[k] for k in languages], dtype=float)
    return LanguageModel(
        languages,
        np.ascontiguousarray(np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)),
        np.log(total / total.sum()),
    )


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score``, the language's probability under the model.

    Null texts and texts without a letter are ``und`` with score 0.  Whole
    texts are scored, ``GRAMS_AT_ONCE`` n-grams at a time.  Repeated rows stay,
    and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    shared = broadcast_value(docs.sparkSession, model)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), has_letter(F.col(text_col)).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: LanguageModel = shared.value
        names = np.array(fitted.languages, dtype=object)
        for part, texts in text_slices(batches, "text", 1_000_000):
            total = np.tile(fitted.log_prior, (len(texts), 1))
            for grams, sizes in ngram_buckets([t or "" for t in texts], fitted.log_probability.shape[0]):
                add_scores(total, fitted.log_probability, grams, sizes)
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            known = part.column("known").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                ],
                ["id", "lang_pred", "score"],
            )

    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
