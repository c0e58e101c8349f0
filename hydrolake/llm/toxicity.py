"""Toxicity by the nearest labelled texts under exact TF-IDF cosine."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.text import broadcast_value, text_slices
from hydrolake.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(3, 9)  # lengths of the word beginnings that serve as terms
REPEATS = (2, 3, 5)
REMEMBERED_WORDS = 200_000
BLOCK = 512


class Stems(dict[str, tuple[str, ...]]):
    """The beginnings of words and the whole words, remembered per word.

    With ``known``, only those beginnings count.
    """

    def __init__(self, known: frozenset[str] | None = None) -> None:
        self.known = known

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = dict.fromkeys([*(word[:size] for size in STEMS), word])
        self[word] = stems = tuple(found if self.known is None else filter(self.known.__contains__, found))
        return stems


def terms_of(text: str, stems: Stems) -> list[str]:
    """The terms of a text: the beginnings of its words.

    A beginning that returns is a further term at each count in ``REPEATS``:
    one chance hit in a long text should not look like a text full of them.
    """
    if len(stems) > REMEMBERED_WORDS:
        stems.clear()
    times = Counter(chain.from_iterable(map(stems.__getitem__, WORD.findall(text.lower()))))
    again = [f"{stem} {n}" for stem, count in times.items() if count > 1 for n in REPEATS if count >= n]
    return [*times, *again]


class BlockMaxIndex:
    """Inverted index over normalised vectors that keeps each posting block's largest weight.

    Vectors are numbered so that alike ones share blocks.  The block maxima
    bound every cosine in a block; blocks are searched from the highest bound
    down, and the search stops once no bound reaches the ``k``-th best found.
    """

    def __init__(self, vectors: list[dict[str, float]]) -> None:
        self.order = sorted(range(len(vectors)), key=lambda n: sorted(vectors[n].items(), key=lambda t: (-t[1], t[0])))
        self.blocks = -(-len(vectors) // BLOCK)
        lists: dict[str, list[tuple[int, float]]] = {}
        for place, n in enumerate(self.order):
            for term, weight in vectors[n].items():
                lists.setdefault(term, []).append((place, weight))
        self.postings = {}
        for term, posts in lists.items():
            places = np.array([p for p, _ in posts])
            weights = np.array([w for _, w in posts])
            block, starts = np.unique(places // BLOCK, return_index=True)
            spans = {int(b): slice(s, e) for b, s, e in zip(block, starts, [*starts[1:], len(places)])}
            self.postings[term] = (places, weights, block, np.maximum.reduceat(weights, starts), spans)

    def nearest(self, query: dict[str, float], k: int) -> list[tuple[float, int]]:
        """The ``k`` vectors of highest cosine above 0 as (cosine, number), best first."""
        known = [(weight, *self.postings[term]) for term, weight in query.items() if term in self.postings]
        bounds = np.zeros(self.blocks)
        for weight, _, _, block, most, _ in known:
            bounds[block] += weight * most
        best: list[tuple[float, int]] = []
        for b in np.argsort(-bounds, kind="stable").tolist():
            if bounds[b] <= 0 or (len(best) == k and bounds[b] < best[0][0] - 1e-12):
                break
            cosines = np.zeros(BLOCK)
            for weight, places, weights, _, _, spans in known:
                if b in spans:
                    cosines[places[spans[b]] - b * BLOCK] += weight * weights[spans[b]]
            for at in np.flatnonzero(cosines > (best[0][0] if len(best) == k else 0)).tolist():
                entry = (float(cosines[at]), -(b * BLOCK + at))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(cosine, self.order[-place]) for cosine, place in sorted(best, reverse=True)]


def fit_logistic(x: np.ndarray, labels: np.ndarray) -> dict[str, float]:
    """Slope and offset of the logistic curve through 0/1 labels, by Newton steps; a weak prior keeps them near 1 and 0."""
    values = np.array([1.0, 0.0])
    if len(np.unique(labels)) < 2:
        return {"slope": 1.0, "offset": 0.0}
    rows = np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ values, -30, 30)))
        slope = rows.T @ (labels - p) - (values - [1.0, 0.0])
        values = values + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2), slope)
    return {"slope": max(float(values[0]), 0.1), "offset": float(values[1])}


@dataclass(frozen=True)
class ToxicityModel:
    """Labelled examples behind an index, the terms' rarity, and the rate among texts without any term.

    ``slope`` and ``offset`` turn the log-odds of the votes into calibrated ones.
    """

    index: BlockMaxIndex
    ids: list[int]
    toxic: np.ndarray
    rarity: dict[str, float]
    base_rate: float
    neighbours: int
    slope: float = 1.0
    offset: float = 0.0

    def stems(self) -> Stems:
        """A memory of words for scoring texts in one task."""
        return Stems(frozenset(term.split(" ")[0] for term in self.rarity))

    def vector(self, text: str, stems: Stems) -> dict[str, float]:
        """Normalised TF-IDF weights of a text's known terms."""
        raw = {term: self.rarity[term] for term in terms_of(text, stems) if term in self.rarity}
        size = math.sqrt(sum(w * w for w in raw.values()))
        return {term: w / size for term, w in raw.items()}

    def log_odds(self, near: list[tuple[float, int]]) -> float:
        """What examples vote, each with the inverse of its distance; the base rate has one vote of distance 1."""
        votes = np.array([1 / (1.05 - min(cosine, 1.0)) for cosine, _ in near])
        labels = np.array([self.toxic[n] for _, n in near])
        share = float((votes @ labels + self.base_rate) / (votes.sum() + 1))
        share = min(max(share, 1e-6), 1 - 1e-6)
        return math.log(share / (1 - share))

    def score(self, text: str, stems: Stems) -> tuple[float, list[int]]:
        """Toxicity from 0 to 1 and the ids of the examples that speak for it."""
        near = self.index.nearest(self.vector(text, stems), self.neighbours)
        if not near:
            return self.base_rate, []
        odds = self.slope * self.log_odds(near) + self.offset
        return 1 / (1 + math.exp(-min(max(odds, -30.0), 30.0))), [self.ids[n] for _, n in near]

    def calibrated(self, vectors: list[dict[str, float]], examples: int) -> ToxicityModel:
        """The model with log-odds fitted to the labels of about ``examples`` of its own texts.

        Each is scored by its neighbours without itself, and a logistic curve
        is fitted to the outcome.  Labels of one kind alone leave the votes as they are.
        """
        step = max(1, len(vectors) // examples)
        odds, labels = [], []
        for n in range(0, len(vectors), step):
            near = [(c, m) for c, m in self.index.nearest(vectors[n], self.neighbours + 1) if m != n]
            if near:
                odds.append(self.log_odds(near[: self.neighbours]))
                labels.append(self.toxic[n])
        return replace(self, **fit_logistic(np.array(odds), np.array(labels)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 12_000,
    least_association: float = 40.0,
    neighbours: int = 15,
    calibration_examples: int = 1_500,
) -> ToxicityModel:
    """Learn from about ``max_examples`` labelled texts, drawn by a hash of their ids.

    The terms are all those whose presence goes with the label (chi-squared of
    at least ``least_association``): in long texts the other words would drown
    the few that matter.  The ``neighbours`` nearest examples vote on a text,
    and ``calibration_examples`` of the examples turn the votes into
    probabilities.  Labels other than 0 and 1 and labels without a text teach
    nothing.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("toxic"))
    share = min(1.0, max_examples / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < share * 1_000_003)
    # The sample's size is bounded by max_examples, so its ids can go to every executor.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(drawn), F.col("id") == F.col("_id")).select(
        "id", "text", F.col("toxic").cast("int").alias("toxic")
    )

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = Stems()
        for part, texts in text_slices(batches, "text"):
            seen: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
            for text, label in zip(texts, part.column("toxic").to_pylist()):
                seen[label].update(terms_of(text, stems))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([seen[y][t] for t in terms], pa.int64()) for y in (0, 1))],
                ["term", "clean", "toxic"],
            )

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    total = clean + toxic
    held = F.col("clean") + F.col("toxic")
    off = F.col("toxic") * clean - F.col("clean") * toxic
    association = off * off * F.lit(float(total)) / (held * (total - held) * F.lit(float(max(clean * toxic, 1))))
    chosen = (
        sample.mapInArrow(presence, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").cast("double").alias("clean"), F.sum("toxic").cast("double").alias("toxic"))
        .where(held < total)
        .select("term", held.alias("held"), association.alias("association"))
        .where(F.col("association") >= least_association)
        .collect()
    )
    rarity = {r["term"]: 1 + math.log(total / r["held"]) for r in chosen}
    blank = ToxicityModel(BlockMaxIndex([]), [], np.zeros(0), rarity, 0.0, neighbours)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = blank.stems()
        for part, texts in text_slices(batches, "text"):
            found = [blank.vector(t, stems) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("toxic"),
                    pa.array([list(v) for v in found], pa.list_(pa.string())),
                    pa.array([list(v.values()) for v in found], pa.list_(pa.float64())),
                ],
                ["id", "toxic", "terms", "weights"],
            )

    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(vectors, f"id {kind}, toxic int, terms array<string>, weights array<double>").collect()
    rows.sort(key=lambda r: r["id"])
    marked = [r for r in rows if r["terms"]]
    plain = [r["toxic"] for r in rows if not r["terms"]]
    held = [dict(zip(r["terms"], r["weights"])) for r in marked]
    return ToxicityModel(
        BlockMaxIndex(held),
        [r["id"] for r in marked],
        np.array([r["toxic"] for r in marked], dtype=float),
        rarity,
        # One more text of the overall rate stands for what the examples do not show.
        (sum(plain) + toxic / max(total, 1)) / (len(plain) + 1),
        neighbours,
    ).calibrated(held, calibration_examples)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``evidence``.

    ``evidence`` lists the ids of the nearest examples.  Whole texts are
    scored; null counts as empty and, like every text without a known term,
    gets the base rate.  Input columns of those names are replaced; repeated
    rows stay, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score", "predicted", "evidence")
    shared = broadcast_value(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: ToxicityModel = shared.value
        stems = fitted.stems()
        for part, texts in text_slices(batches, text_col):
            scored = [fitted.score(t or "", stems) for t in texts]
            scores = np.array([s for s, _ in scored])
            yield pa.RecordBatch.from_arrays(
                [
                    *part.columns,
                    pa.array(scores),
                    pa.array((scores >= 0.5).astype(np.int32)),
                    pa.array([near for _, near in scored], pa.list_(pa.int64())),
                ],
                [*part.schema.names, "score", "predicted", "evidence"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, score double, predicted int, evidence array<long>")
