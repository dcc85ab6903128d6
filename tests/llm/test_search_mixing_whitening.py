"""Lexical search, source mixing and whitening against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from plain import FOLD, WORD
from pyspark.sql import functions as F

from promolens.llm import lexical_search
from promolens.llm.lexical_search import search
from promolens.llm.source_mixing import mix_documents
from promolens.llm.whitening import eigenvectors, fixed_point, whiten

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
STEMS = ["river", "stone", "Bird", "snow", "field", "café", "über", "x²", "7", "mill", "THE", "of"]


def made_up_text(rng: np.random.Generator, size: int) -> str:
    ranks = np.minimum(rng.zipf(1.4, size), 400)
    return " ".join(f"{STEMS[r % len(STEMS)]}{r // len(STEMS) or ''}" + ",-"[: r % 3] for r in ranks)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    odd = [None, "", " ,;\n", "river", "a" * 40_000, "snow " * 9_000, made_up_text(rng, 30_000)]
    return odd + [made_up_text(rng, int(n)) for n in rng.integers(1, 300, 400)] + ["river bird snow"] * 70


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 4}", "x", 1.5, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, terms string, place double, row int")


def plain_ranking(texts, query, top):
    counts = [Counter(TERM.findall((t or "").translate(FOLD))) for t in texts]
    sizes = [c.total() for c in counts]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for c in counts for t in c)
    scores = Counter()
    for term in set(TERM.findall((query or "").translate(FOLD))):
        weight = floor(1000 * log((2 * n_docs + 2) / (2 * held[term] + 1)))
        for i, c in enumerate(counts):
            if c[term]:
                length = 50 + 50 * sizes[i] * n_docs // n_terms
                scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * length))
    best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
    return [(rank, i, -s) for rank, (s, i) in enumerate(best, 1)]


def test_search_equals_scoring_every_document(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 32)
    monkeypatch.setattr(lexical_search, "QUERIES", 5)
    asked = [None, "", "river bird snow", "snow, snow! BIRD12 café3", "nowhere", "the of 7", "a" * 40_000, texts[50], texts[6]]
    queries = spark.createDataFrame([(i, t, "z") for i, t in enumerate(asked)] + [(2, asked[2], "z")], "item_id long, text string, rank string")
    found = defaultdict(list)
    for r in search(docs, queries, top=20).orderBy("item_id", "rank").collect():
        found[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert dict(found) == {i: best for i, t in enumerate(asked) if (best := plain_ranking(texts, t, 20))}


def test_search_without_documents_or_queries(docs):
    queries = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert search(docs.where("false"), queries).count() == 0
    assert search(docs, queries.where("false")).count() == 0


def test_signatures_never_miss_a_term(docs):
    counted = lexical_search.count_terms(docs, "doc_id")
    blocks = lexical_search.signatures(counted).collect()
    hashed = counted.where("n_terms > 0").select("row", "n_terms", F.transform("terms", lambda t: F.xxhash64(t)).alias("codes"), "counts").collect()
    by_row = {r.row: r for r in hashed}
    assert sorted(row for b in blocks for row in b["rows"]) == sorted(by_row)
    for block in blocks:
        for place, row in enumerate(block["rows"]):
            held = by_row[row]
            query = lexical_search.Queries([], np.array(held.codes), np.ones(len(held.codes), int), [np.arange(len(held.codes))], (100, 10_000))
            bound = next(query.upper_bounds(np.array(block["sizes"]), block["bits"], block["slices"]))[place]
            parts = lexical_search.term_part(np.array(held.counts), lexical_search.length_factor(held.n_terms, 100, 10_000))
            assert bound >= parts.sum()


def plain_targets(sizes: dict, weights, repeats: int) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left = {}, set(names)
    while left:
        share = (sum(sizes.values()) - sum(targets.values())) / sum(weight[s] for s in left)
        over = {s for s in left if share * weight[s] > repeats * sizes[s]}
        targets |= {s: repeats * sizes[s] for s in over} if over else {s: share * weight[s] for s in left}
        left -= over or left
    return targets


def test_mix_meets_its_targets_all_along(docs, texts):
    mix = mix_documents(docs).collect()
    sizes, taken, each = Counter(), Counter(), defaultdict(int)
    for i, text in enumerate(texts):
        sizes[None if i % 11 == 0 else f"s{i % 4}"] += len(WORD.findall(text or ""))
    targets = plain_targets(sizes, (5, 2, 1), 3)
    whole, place = sizes.total(), 0
    for r in sorted(mix, key=lambda r: (r.place, r.taken)):
        assert r.place == place or not r.taken
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        place += r.taken
        taken[r.source] += r.taken
        each[r.doc_id] += r.taken
        assert all(abs(taken[s] - place * t / whole) <= 30_001 for s, t in targets.items())
    assert place == whole and set(each) == set(range(len(texts)))
    assert all(abs(taken[s] - t) <= 1 + len(targets) for s, t in targets.items())
    assert all(n <= 3 * len(WORD.findall(texts[i] or "")) for i, n in each.items())
    assert sorted(mix_documents(docs.repartition(3)).collect()) == sorted(mix)


def test_a_small_source_is_repeated_and_its_rest_reshared(spark):
    sizes = {"a": [2, 3], "b": [40] * 5, "c": [10] * 30, None: [0]}
    rows = [(None, "w " * n, s) for s, many in sizes.items() for n in many]
    mix = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), repeats=2)
    found = {r.source: (r.target, r.taken) for r in mix.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()}
    assert found == {s: (pytest.approx(t), pytest.approx(t, abs=2)) for s, t in plain_targets({s: sum(n) for s, n in sizes.items()}, (5, 2, 1), 2).items()}
    assert found["a"][1] == 10
    assert mix_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


@pytest.mark.parametrize("values", [np.geomspace(1e5, 1e-2, 40), np.r_[np.full(9, 5.0), 5 + 1e-9 * np.arange(12), np.arange(1, 4)], np.zeros(4), np.ones(1)])
def test_refined_eigenvectors_reach_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    symmetric = (turn * values) @ turn.T
    symmetric = (symmetric + symmetric.T) / 2
    found, vectors = eigenvectors(symmetric)
    size = values.max() or 1
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-14
    assert np.abs(symmetric @ vectors - vectors * found).max() <= 1e-11 * size


def test_whitening_equals_a_plain_one(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 70]
    odd = [None, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], []]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:1] + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    found = whiten(table.select("vec_id", fixed_point("embedding", 1024, 100_000).alias("vector"), "n"), 4).orderBy("vec_id").collect()
    codes = np.floor(1024 * np.array(vectors + vectors[:1], np.float32).astype(float)).astype(int) + 100_000
    assert [r.vec_id for r in found] == list(range(301))
    assert [r.deviation for r in found] == ((301 * codes - codes.sum(0)) ** 2).sum(1).tolist()
    centred = (301 * codes - codes.sum(0)) / 301
    values, turn = np.linalg.eigh(centred.T @ centred / 301)
    want = (centred @ turn / np.sqrt(values))[:, ::-1][:, :4]
    whitened = np.array([r.whitened for r in found])
    assert np.abs(whitened - want * np.sign(want[0] * whitened[0])).max() < 1e-9
    assert found[0].explained == pytest.approx((values / values.sum())[::-1][:4].tolist())
    assert found[0].identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    rows = spark.createDataFrame([(i, [5, 7]) for i in range(3)] + [(9, [2**62, 1])], "vec_id long, vector array<long>")
    assert [r.whitened for r in whiten(rows.where("vec_id < 9"), 2).collect()] == [[]] * 3
    assert whiten(rows.where("false"), 2).count() == 0
    assert {r.deviation is None for r in whiten(rows, 2).collect()} == {True}
