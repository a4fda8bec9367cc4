"""Vector search, vector codes and lexical ranking against plain loops, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import lexical_search, vector_codes, vector_search
from tessera.llm.vectors import whole_numbers


def test_unusable_vectors_are_null(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf"), 1.0],), (None,), ([],), ([1e30],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(whole_numbers(F.col("v"), 256)).collect()]
    assert got == [[128, -1], None, None, None, None, [], [1 << 27]]


@pytest.mark.parametrize("spread,blocks", [(3, (16_384, 32_768)), (40, (7, 50))])
def test_nearest_vectors_are_those_of_all_pairs(spark, spread, blocks):
    rng = random.Random(spread)
    centres = [[rng.randrange(-300, 300) for _ in range(5)] for _ in range(6)]
    rows = [(k, [c + rng.randrange(-spread, spread) for c in rng.choice(centres)]) for k in range(400)]
    # a third of all rows are one vector, some rows repeat, one id has two vectors, one vector is short
    rows += [(1000 + k, centres[0]) for k in range(200)] + rows[:30] + [(5, centres[1]), (2000, [9]), (2001, None), (None, centres[2]), (2002, [])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    asked = table.where("id % 10 = 0")
    got = {}
    for r in vector_search.nearest_vectors(asked, table, 5, 8, *blocks).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    queries = {}
    for i, v in rows:
        if i is not None and i % 10 == 0 and v is not None:
            queries[i] = min(v, queries.get(i, v))
    want = {}
    for i, v in queries.items():
        best = {}
        for j, w in rows:
            if j is not None and j != i and w is not None:
                best[j] = max(dot(v, w), best.get(j, dot(v, w)))
        top = sorted((-s, j) for j, s in best.items())[:5]
        want[i] = [(k + 1, j, -s) for k, (s, j) in enumerate(top)]
    assert got == want
    assert vector_search.nearest_vectors(asked, table.limit(0), 5).count() == 0
    assert vector_search.nearest_vectors(asked.limit(0), table, 5).count() == 0


def test_few_vectors_are_all_listed(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [2, 1]), (3, [0, 0])], "id long, vector array<long>")
    got = vector_search.nearest_vectors(table, table, 5).where("query_id = 1").orderBy("rank").collect()
    assert [(r["id"], r["score"]) for r in got] == [(2, 4), (3, 0)]


def test_far_cells_get_no_data():
    pivots = np.array([[1000.0, 0], [-1000, 0]])
    least = vector_search._least_distances(pivots, np.array([5.0, -1]), [(0, k, float(k)) for k in range(9)], 3)
    assert least[0, 0] <= 0 and least[0, 1] > 1000 and np.isinf(least[1]).all()


def codes_by_loops(vectors: dict, parts: int, entries: int, rounds: int):
    width = len(next(iter(vectors.values()))) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(vectors[i], p) for i in sorted(vectors)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        own = {i: [nearest(v, p) for p in range(parts)] for i, v in vectors.items()}
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [cut(v, p) for i, v in vectors.items() if own[i][p] == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    coded = {i: [nearest(v, p) for p in range(parts)] for i, v in vectors.items()}
    return books, {i: ("".join(f"{c:02x}" for c in cs), sum(far(cut(vectors[i], p), books[p][c]) for p, c in enumerate(cs))) for i, cs in coded.items()}


@pytest.mark.parametrize("spread,entries", [(2, 13), (400, 16)])
def test_codes_are_those_of_plain_rounds(spark, spread, entries):
    rng = random.Random(entries)
    centres = [[rng.randrange(-200, 200) for _ in range(6)] for _ in range(9)]
    vectors = {k: [c + rng.randrange(-spread, spread) for c in rng.choice(centres)] for k in range(300)}
    vectors |= {k: centres[0] for k in range(300, 420)}
    rows = [(k, v, "x") for k, v in vectors.items()] + [(999, None, "y")]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>, code string").repartition(3), 2, entries, 3)
    want_books, want = codes_by_loops(vectors, 2, entries, 3)
    assert [b.tolist() for b in books] == want_books
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == want


def test_codes_of_few_or_no_vectors(spark):
    rows = [(1, [5, 5, 5]), (None, [7, 7, 7]), (1, [5, 5, 6])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    coded, books = vector_codes.compress_vectors(table, 2)
    assert coded.count() == 3 and all(len(b) == 1 for b in books)
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


def test_whole_nodes_are_assigned_at_once():
    points = np.repeat(np.array([[0, 0], [900, 900]]), 500, 0)
    entries = np.array([[1, 0], [901, 900], [5000, 0]])
    codes, sums, counts = vector_codes.nearest_entries(points, entries, vector_codes.Tree(entries, 1))
    assert codes.tolist() == [0] * 500 + [1] * 500 and counts.tolist() == [500, 500, 0] and sums[1].tolist() == [450_000] * 2


def ranked_by_loops(docs: list, items: dict, top: int):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n_docs // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])}
    return out


def test_ranks_are_those_of_a_plain_sum(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(40)] + ["É", "é", "日本", "X9"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", " "]) for _ in range(n))
    docs = [(k, text(rng.randrange(60))) for k in range(150)] + [(500, "W1"), (501, "w1"), (502, None), (503, ""), (None, "w1"), (500, "w1")]
    phrases = [text(6) for _ in range(5)]
    items = {k: f"{rng.choice(phrases)} {rng.choice(phrases)} {text(3)}" for k in range(30)} | {77: "nowhere", 78: "", 79: None}
    table, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = ranked_by_loops(docs, items, 10)
    assert {tuple(r) for r in lexical_search.rank_documents(table.repartition(3), asked, 10).collect()} == want
    monkeypatch.setattr(lexical_search, "row_blocks", lambda df, _: ([r] for r in df.limit(3).collect()))
    some = {tuple(r) for r in lexical_search.rank_documents(table, asked.where("item_id < 3"), 10).collect()}
    assert some == {r for r in want if r[0] < 3}
    monkeypatch.undo()
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0 == lexical_search.rank_documents(table, asked.limit(0)).count()


def test_shared_terms_are_summed_once():
    queries = [{0, 1, 2, k} for k in range(3, 9)]
    shared = lexical_search.SharedSums(queries, 9)
    assert len(shared.nodes) == 12  # the three common terms are one node
    terms = np.arange(18).reshape(9, 2) ** 2
    assert shared.totals(terms).tolist() == [terms[sorted(q)].sum(0).tolist() for q in queries]
