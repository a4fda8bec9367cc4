"""Archives' index, formatted conversations, the URL model and token matrices against plain versions; all rows are made up for the tests."""

import glob
import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import archives, chat, line_dedup, matrices, urls
from tessera.llm.tokens import tokenizer_definition
from tests.llm.test_corpus import text


def test_the_index_is_in_order_over_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(archives, "CAPTURES_A_RANGE", 100)
    rng = random.Random(5)
    rows = [(rng.choice(["com,a)/", "com,a)/", "org,b)/x", f"net,{rng.randrange(50)})/"]), f"2026-03-{rng.randrange(10, 13)}", rng.choice([None, *range(400)])) for _ in range(900)]
    found = archives.merged_index(spark.createDataFrame(rows, "url_key string, captured_at string, page_id long").repartition(7))
    got = [tuple(r) for r in found.withColumn("part", F.spark_partition_id()).collect()]
    assert len({r[3] for r in got}) > 5 and [r[3] for r in got] == sorted(r[3] for r in got)
    assert [r[:3] for r in got] == sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0))


def test_conversations_come_back_from_their_formatted_text(spark):
    marks = ["</turn>", "### user: ", "\\", "#", ":", "</", "\n", "x", "y", "é😀", " ", "assistant"]
    rng = random.Random(8)
    talks = {c: [(rng.choice(["user", "assistant", None, "a: b"]), rng.choice([None, "".join(rng.choices(marks, k=rng.randrange(9)))])) for _ in range(rng.randrange(1, 7))] for c in range(60)}
    rows = [(c, k, *turn, "other") for c, turns in talks.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert len(got) == 60
    for c, turns in talks.items():
        learned = "".join(t or "" for role, t in turns if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), sha("".join(f"{role or ''}\n{t or ''}\n" for role, t in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))


def test_the_url_model_judges_hosts_it_has_not_seen(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    page = lambda blocked: (f"{'casino-' if blocked else ''}{word()}.org", f"/{word()}/{'bonus' if blocked else 'news'}", int(blocked))
    labelled = spark.createDataFrame([page(k % 2) for k in range(300)], "host string, path string, blocked int")
    unseen = [(f"https://{host}{path}?q", "block" if blocked else "allow") for host, path, blocked in (page(k % 2) for k in range(100))]
    got = urls.judge_urls(spark.createDataFrame(unseen, "url string, want string"), labelled).collect()
    assert len(got) == 100 and all(r.rule is None for r in got)
    assert sum(r.verdict == r.want for r in got) >= 95


def test_bins_are_chosen_as_by_a_search_through_all(spark):
    rng = random.Random(4)
    for capacity in (1, 7, 64, 100):
        sizes = [rng.randrange(1, capacity + 1) for _ in range(200)]
        free = []
        for size in sorted(sizes, reverse=True):
            room = [f for f in free if f >= size]
            if room:
                free.remove(min(room))
            free.append((min(room) if room else capacity) - size)
        bins = matrices.best_fit_decreasing(sizes, capacity)
        assert sorted(i for b in bins for i in b) == list(range(200))
        assert sorted(capacity - sum(sizes[i] for i in b) for b in bins) == sorted(free)


def test_matrix_files_hold_the_rows(spark, scratch):
    docs = spark.createDataFrame([(k, text(k, 5 + 11 * k)) for k in range(30)] + [(99, None)], "doc_id long, text string")
    rows = matrices.packed_rows(docs, tokenizer_definition(), length=64)
    path = os.path.join(scratch, f"matrices-{random.randrange(10**9)}")
    matrices.write_matrices(rows, path, length=64)
    found = np.concatenate([np.fromfile(f, "<u4").reshape(-1, 3, 64) for f in glob.glob(f"{path}/part-*")])
    want = [np.concatenate([np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4"), r.segment_ends[1:], [64] * (65 - len(r.segment_ends))]).tolist() for r in rows.collect()]
    assert sorted(found.reshape(-1, 192).tolist()) == sorted(want)
    matrices.write_matrices(rows.limit(0), f"{path}-empty", length=64)
    assert sum(map(os.path.getsize, glob.glob(f"{path}-empty/part-*"))) == 0


def test_white_space_does_not_change_the_lines(spark):
    rng = random.Random(6)
    parts = [["ban", "bel.", "é", "a", "bor!", " ", " ", " ", "\n", "\n\n"], ["ban", "bel.", " ", "  ", "\n", "\n\n", " \n", "\n ", "\n\n\n", "\t", "\r\n"]]
    texts = ["", " ", "\n", "a", "a ", "a\n", "a\n ", "a \n", " a", "\na", "a\n\n", "a\n\n\n", *("".join(rng.choices(parts[k % 2], k=rng.randrange(80))) for k in range(300))]
    # the last texts have a tab behind them, which ends no line
    df = spark.createDataFrame([(t, t + "\t") for t in texts], "a string, b string")
    for row in df.select("a", line_dedup.lines(F.col("a")).alias("plain"), line_dedup.lines(F.col("b")).alias("other")).collect():
        raw, at, cut = row.a.encode(), 0, []
        for line in row.plain:
            cut.append(raw[at:at + line.bytes])
            at += line.bytes
        assert b"".join(cut) == raw or not row.a.strip()
        assert [x.hash for x in row.plain] == [x.hash for x in row.other]
        assert [x.bytes for x in row.plain][:-1] == [x.bytes for x in row.other][:-1]
