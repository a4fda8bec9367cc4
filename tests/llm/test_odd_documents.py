"""Repeated rows, clashing column names and large test sets; all rows are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import decontamination, line_dedup, quality
from tessera.llm.components import connected_components
from tessera.llm.following import with_following
from tests.llm.test_corpus import text

#: Names that the operators use for columns of their own.
CLASHING = ["starts", "score", "removed_lines", "n_words", "spans", "items", "rest", "version", "lines", "range", "parts", "first"]


@pytest.fixture(scope="module")
def repeated(spark):
    passage = text(50, 80)
    rows = [(1, f"{text(1, 60)}\n{passage}"), (1, f"{text(1, 60)}\n{passage}"), (2, f"{text(2, 60)}\n{passage}"), (3, text(3, 80)), (4, None), (5, ""), (None, text(4, 50))]
    return spark.createDataFrame([(*r, *map(str, range(len(CLASHING)))) for r in rows], "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING))


def test_equal_rows_keep_the_same_lines(repeated):
    before = {(r["doc_id"], r["text"]) for r in repeated.collect()}
    after = line_dedup.drop_repeated_lines(repeated)
    assert sorted(after.columns) == sorted(repeated.columns)
    got = after.collect()
    assert len(got) == 7 and all(r["starts"] == "0" and r["first"] == "11" for r in got)
    changed = {(r["doc_id"], r["text"]) for r in got} - before
    assert [i for i, _ in changed] == [2] and sum(r["doc_id"] == 1 for r in got) == 2


def test_stages_return_their_columns_as_they_were(spark, repeated, monkeypatch):
    benchmark = spark.createDataFrame([(1, " ".join(text(3, 80).split()[10:30]))], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 1)], "doc_id long, quality int")
    monkeypatch.setattr(corpus_pipeline, "corpus_table", lambda spark, folder, name: benchmark)
    monkeypatch.setattr(quality, "corpus_table", lambda spark, folder, name: labels)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, repeated, "")
        assert out.columns == repeated.columns
        left[name] = out.collect()
        assert all(r[c] == str(k) for r in left[name] for k, c in enumerate(CLASHING))
    ids = {name: sorted(r["doc_id"] or 0 for r in rows) for name, rows in left.items()}
    assert ids["repeated passages"] == ids["near copies"] == ids["benchmark passages"] == [0, 1, 1, 2, 3, 4, 5]
    assert [len(r["text"].split()) for r in left["benchmark passages"] if r["doc_id"] == 3] == [60]
    assert corpus_pipeline.STAGES[-1][1](spark, repeated, "").count() >= 7


def test_a_large_test_set_is_searched_in_blocks(spark, repeated, monkeypatch):
    items = [(k, " ".join(text(k % 4, 80).split()[k:k + 15])) for k in range(12)] + [(99, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    columns = ["doc_id", "text", "n_words", "spans", "items"]
    for cleaned in (False, True):
        whole = decontamination.find_leaks(repeated, benchmark, cleaned=cleaned).select(*columns).collect()
        with monkeypatch.context() as small:
            small.setattr(decontamination, "TEST_BYTES", 250)
            assert sorted(decontamination.find_leaks(repeated, benchmark, cleaned=cleaned).select(*columns).collect(), key=str) == sorted(whole, key=str)
    assert sum(len(r["items"]) for r in whole) > 4


def test_windows_against_a_plain_search(spark):
    rng = random.Random(8)
    passages = [text(100 + k, 40) for k in range(4)]
    rows = [(k, "\n".join(rng.choice([text(k * 9 + j, 20), rng.choice(passages)]) for j in range(4))) for k in range(25)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # here each line ends at a line break or at the same words inside, so whole text lines are a lower bound
    seen = set()
    for k, t in rows:
        lines = t.split("\n")
        threes = [tuple(lines[i:i + 3]) for i in range(len(lines) - 2)]
        gone = {j for i, w in enumerate(threes) if w in seen or w in threes[:i] for j in range(i, i + 3)}
        seen.update(threes)
        assert got[k].split() == " ".join(x for j, x in enumerate(lines) if j not in gone).split()


def test_long_chains_take_few_rounds(spark, monkeypatch):
    import tessera.llm.components as components
    names, keep = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: names.append(name) or keep(df, name))
    chain = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(900, 901), (901, 902), (900, 902), (950, 950)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert got == {k: 0 for k in range(301)} | {k: 900 for k in (900, 901, 902)}
    assert names.count("moves") / 2 < 16


@pytest.mark.parametrize("ranges", [1, 5, 200])
def test_every_document_finds_the_next(spark, ranges):
    ids = random.Random(ranges).sample(range(1000), 90)
    rows = [(i, f"t{i}") for i in ids] + [(ids[0], "zz"), (ids[1], f"t{ids[1]}"), (None, "x")]
    got = with_following(spark.createDataFrame(rows, "doc_id long, text string"), ranges).select("doc_id", "text", "next.doc_id", "next.text").collect()
    ids.sort()
    assert sorted(tuple(r) for r in got) == [(a, f"t{a}", b, f"t{b}") for a, b in zip(ids, ids[1:] + ids[:1])]
    one = spark.createDataFrame(rows[:1], "doc_id long, text string")
    assert with_following(one, ranges).count() == 1 and with_following(one.limit(0), ranges).count() == 0


def test_white_space_between_words_does_not_matter(spark):
    passage = [f"{w}{'.' if k % 7 == 6 else ''}" for k, w in enumerate(text(60, 60).replace(".", "").split())]
    rows = [(k, s.join(passage)) for k, s in enumerate([" ", "\t", "  ", " \r ", "\u000b"])]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1]} | {k: "" for k in range(1, 5)}


def test_added_columns_travel_with_the_next_document(spark):
    rows = [(k, "x" * k) for k in range(40)]
    pairs = with_following(spark.createDataFrame(rows, "doc_id long, text string"), 6, {"n": F.length("text")})
    assert {(r["n"], r["next"]["n"]) for r in pairs.collect()} == {(k, (k + 1) % 40) for k in range(40)}
