"""Deduplication, decontamination and fingerprint operators against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hydrolake.llm import components, decontamination, exact_dedup, simhash, substring_dedup

# Columns that share names with the operators' own; they must not disturb them.
EXTRA = ", id string, hash string, term string, start int, n int, node string"


def table(spark, rows, extra=True):
    schema = "doc_id long, text string" + (EXTRA if extra else "")
    return spark.createDataFrame([(*r, *(["x", "x", "x", 1, 1, "x"] if extra else [])) for r in rows], schema)


def prose(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(words))


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(spark, keep, weak):
    """With a hash that collides for texts of equal length, the bytes still tell texts apart."""
    texts = ["abc", "abd", "abc", None, "", "Abc", "x" * 200_000, "x" * 200_000, "abc"]
    hashed = (lambda t: F.length(t)) if weak else exact_dedup.content_hash
    got = exact_dedup.exact_duplicates(table(spark, enumerate(texts)), keep=keep, hash_text=hashed).collect()
    groups = {}
    for n, t in enumerate(texts):
        groups.setdefault(t or "", []).append(n)
    pick = min if keep == "smallest" else max
    want = {n: (pick(groups[t or ""]), len(groups[t or ""])) for n, t in enumerate(texts)}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got) and len(got) == len(texts)


def test_simhash_matches_its_definition():
    for text in [None, "", " \t", "One", "a b c", "A b c d", "a b c d a b c d a b c d", prose(1, 300)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text, 4) == want


def test_forest_links_all_near_fingerprints():
    """Chains of small changes around a few centres, next to unrelated values."""
    pick = random.Random(5)
    marks = {pick.getrandbits(64) for _ in range(300)}
    for centre in list(marks)[:5]:
        for _ in range(80):
            for bit in pick.sample(range(64), pick.randint(1, 4)):
                centre ^= 1 << bit
            marks.add(centre)
    marks = np.array(sorted(marks), dtype=np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4
    want = np.arange(len(marks))
    while True:
        least = np.where(near, want[None, :], len(marks)).min(axis=1)
        if (least == want).all():
            break
        want = least
    assert (simhash.Forest(marks, np.zeros(len(marks), dtype=int)).groups(4) == want).all()


def test_masks_meet_every_near_pair():
    pick = random.Random(7)
    masks = simhash.shard_masks(4)
    for _ in range(2000):
        change = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(change & mask == 0 for mask in masks)


def test_near_duplicates(spark):
    base = prose(2, 400)
    texts = [prose(3, 50), base, base + " end", None, "", base, base.replace(base.split()[200], "other", 1)]
    got = simhash.near_duplicates(table(spark, enumerate(texts))).collect()
    marks = {n: simhash.simhash(t, 4) for n, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == marks
    reach = {n: n for n in marks}
    for _ in marks:
        reach = {n: min(reach[m] for m in marks if (marks[n] ^ marks[m]).bit_count() <= 4) for n in marks}
    assert {r.doc_id: r.component_id for r in got} == reach


def test_components_of_chains_and_stars(spark):
    chain = [(n, n + 1) for n in range(30)]
    star = [(100, n) for n in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (3, 2)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges, "a", "b").collect()}
    assert got == {**{n: 0 for n in range(31)}, **{n: 100 for n in range(100, 160)}}


def brute_contamination(texts, items, width):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        held = words(text)
        for k in range(max(1, len(held) - width + 1) if held else 0):
            windows.setdefault(tuple(held[k : k + width]), set()).add(item)
    result = {}
    for n, text in texts:
        held, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(held) - len(window) + 1):
                if tuple(held[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        result[n] = (len(held), len(hit), sorted(found))
    return result


def test_contamination(spark):
    passage = "Éa b C d e f g h i j k l, m"
    texts = [
        (1, f"x y {passage} z"),
        (2, passage.upper()),
        (3, "short item here and short ITEM, here"),
        (4, None),
        (5, ""),
        (6, "a a a a a a a a a a a a"),
        (7, prose(4, 5000) + " " + passage),
    ]
    items = [(10, passage), (9, passage), (11, "short item"), (12, None), (13, "..."), (14, "a " * 11)]
    got = decontamination.contamination(
        table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == brute_contamination(texts, items, 10)


@pytest.mark.parametrize("small", [0, 500_000])
def test_contamination_by_reordered_passages(spark, monkeypatch, small):
    """With and without a broadcast of the terms; one text holds the item's words in another order."""
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", small)
    item = prose(30, 10)
    turned = " ".join(item.split()[5:] + ["and"] + item.split()[:5])
    docs = table(spark, [(1, f"{prose(31, 300)} {item} x"), (2, f"{prose(32, 300)} {turned} x"), (3, prose(33, 300))])
    items = spark.createDataFrame([(8, item)], "item_id long, text string")
    got = decontamination.contamination(docs, items, slack=12).collect()
    assert {r.doc_id: (r.n_hit, r.items, r.near_items) for r in got} == {1: (10, [8], []), 2: (0, [], [8]), 3: (0, [], [])}


def test_proximity_finds_reordered_words(spark):
    docs = table(spark, [(1, "one two rare four"), (2, "four x rare one y two"), (3, "rare one two")])
    phrases = spark.createDataFrame([(["one", "two", "rare", "four"], [5], "rare", 2)], "phrase array<string>, items array<long>, term string, offset int")
    index = decontamination.build_index(docs, phrases.select("term"), 4)
    found = decontamination.find_phrases(index, phrases, slack=3).collect()
    assert {(r.id, r.exact) for r in found} == {(1, True), (2, False)}
    assert [r.id for r in decontamination.find_phrases(index, phrases).collect()] == [1]


def test_gear_hash_is_the_rolling_sum():
    data = prose(8, 40).encode()
    rolled = substring_dedup.gear_hash(data).tolist()
    for at, fast in enumerate(rolled):
        window = reversed(data[max(0, at - 15) : at + 1])
        assert fast == sum(int(substring_dedup.GEAR[byte]) << age for age, byte in enumerate(window)) % (1 << 32)


def test_repeated_passages(spark):
    """A passage of fifty words is found in any surroundings; other text is left alone."""
    shared = [prose(100 + n, 50) for n in range(20)]
    texts = [(n, f"{prose(n, 70)} {shared[n % 20]} {prose(1000 + n, 90)}") for n in range(40)]
    alone = [(n, prose(2000 + n, 200)) for n in range(40, 60)]
    got = substring_dedup.repeated_passages(table(spark, [*texts, *alone, (60, None), (61, "")])).collect()
    assert {r.doc_id for r in got} == set(range(40))
    held = dict(texts)
    for r in got:
        assert held[r.doc_id][r.start : r.stop].strip() in shared[r.doc_id % 20]
        assert r.first_id == r.doc_id % 20 and r.removable == (r.doc_id >= 20)


def without_removable(texts, passages):
    """The ASCII texts after every removable passage is cut out."""
    left = dict(texts)
    for r in sorted(passages, key=lambda r: -r.start):
        if r.removable:
            left[r.doc_id] = left[r.doc_id][: r.start] + left[r.doc_id][r.stop :]
    return left


def test_copies_that_quote_an_earlier_text_keep_one_copy(spark):
    """Only the quoted line may go from the first copy, and nearly all of the second."""
    line, before, after = prose(1, 40), prose(2, 80), prose(3, 80)
    copy = f"{before} {line} {after}"
    texts = [(1, f"{prose(4, 60)} {line} {prose(5, 60)}"), (5, copy), (9, copy)]
    got = substring_dedup.repeated_passages(table(spark, texts)).collect()
    left = without_removable(texts, got)
    assert left[1] == texts[0][1]
    assert left[5].startswith(before) and left[5].endswith(after) and len(left[5]) < len(copy) - len(line) / 2
    assert left[9] == ""
    assert {(r.doc_id, r.first_id) for r in got if r.removable} == {(5, 1), (9, 1)}


def test_short_matches_do_not_cut_a_passage(spark):
    """A match below the least length neither goes nor splits the passage around it."""
    copy = prose(6, 120)
    texts = [(1, f"{prose(7, 60)} {copy[300:345]} {prose(8, 60)}"), (5, copy), (9, copy)]
    got = substring_dedup.repeated_passages(table(spark, texts)).collect()
    assert [(r.doc_id, r.start, r.stop, r.removable) for r in sorted(got)] == [
        (5, 0, len(copy), False),
        (9, 0, len(copy), True),
    ]


def test_repeats_inside_one_text_can_go(spark):
    passage = prose(9, 60)
    texts = [(3, f"{prose(10, 50)} {passage} {prose(11, 50)} {passage} {prose(12, 50)}")]
    got = sorted(substring_dedup.repeated_passages(table(spark, texts)).collect(), key=lambda r: r.start)
    assert [(r.first_id, r.removable) for r in got] == [(3, False), (3, True)]
    assert without_removable(texts, got)[3].count(passage) == 1


def test_rows_that_share_an_id_are_dropped_one_by_one(spark, tmp_path):
    """Rows delivered twice stay once, and an id's other text outlives a dropped one."""
    a, b, c, d = (prose(n, 400) for n in range(20, 24))
    leak = prose(24, 12)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(stage, rows):
        return sorted(tuple(r) for r in stage(spark, table(spark, rows, extra=False), str(tmp_path)).collect())

    rows = [(1, a), (1, a), (2, b), (2, c), (3, b), (4, None), (4, "")]
    assert [(n, t or "") for n, t in left(corpus_pipeline.drop_copies, [*rows, (3, b)])] == [(1, a), (2, c), (3, b), (4, "")]
    kept = left(corpus_pipeline.drop_near_copies, [(1, a), (2, a + " end"), (2, b), (3, c), (3, c + " end"), (4, d)])
    assert [n for n, _ in kept] == [1, 2, 3, 4] and (1, a) in kept and (2, b) in kept
    assert left(corpus_pipeline.drop_contaminated, [(1, f"{a} {leak}"), (1, b), (2, c)]) == sorted([(1, b), (2, c)])


def test_stages_leave_columns_with_clashing_names_alone(spark, tmp_path):
    """Inputs named like the stages' own results come out unchanged, and empty tables pass."""
    schema = "doc_id long, score string, predicted string, text string, text_sha256 string, fingerprint int, id int"
    rows = [(n, f"s{n}", "p", prose(n, 300), "h", n, 7) for n in range(40, 46)]
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(n, n % 2) for n in range(40, 46)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(1, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and set(map(tuple, left.collect())) <= set(rows), name
        assert name == "toxicity" or left.count() == len(rows)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_empty_tables(spark):
    docs = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert substring_dedup.repeated_passages(docs).count() == 0
    assert decontamination.contamination(docs, items).count() == 0
    clean = decontamination.contamination(table(spark, [(1, "a b")]), items).collect()
    assert [(r.n_words, r.n_hit, r.items) for r in clean] == [(2, 0, [])]
