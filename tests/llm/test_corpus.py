"""Corpus operators on small rows made up for the tests, against plain versions in Python."""

import hashlib
import os
import random
from sys import getsizeof

import numpy as np
import pytest

from tessera.llm import archives, chat, decontamination, fingerprints, line_dedup, matrices, ngram_join, packing, quality, urls
from tessera.llm.tokens import Encoder, tokenizer_definition

WORDS = [f"{a}{b}" for a in "bcdfghjklm" for b in ("an", "el", "or", "ut", "ish")]


def text(seed: int, words: int, line: int = 9) -> str:
    """Invented prose: sentences of made-up words."""
    rng = random.Random(seed)
    chosen = [rng.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(chosen[k:k + line]) + "." for k in range(0, words, line))


def edited(source: str, seed: int, changes: int) -> str:
    words, rng = source.split(" "), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    base = text(1, 160)
    rows = [(k, text(k, 40 + 13 * k)) for k in range(1, 12)] + [(20 + k, edited(base, k, 1 + k)) for k in range(8)]
    rows += [(40, base), (41, base), (42, ""), (43, None), (44, "ban"), (45, text(7, 300) + "\n" + base), (46, "é" * 3000)]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")


def test_encoder_gives_the_tokenizers_own_ids():
    encode = Encoder(tokenizer_definition())
    for t in ["It's 5 o'clock, (naïve) ªº 'tis x's.\"y\" __a__", "İ ΑΣ. J̌ a<|endoftext|>b\x1cc", "ÿ þ ß¿qué?¡ a²", "  \n", "É!!! don't***",
              "Hello — World", "“Quoted” Ωμέγα, ПРИВЕТ! e\u0301 E\u0301 İ! \u0958?", "<|ENDOFTEXT|>x"]:
        assert np.frombuffer(encode(t), np.uint32).tolist() == encode.tokenizer.encode(t, add_special_tokens=False).ids


def test_an_encoder_takes_no_more_memory_for_more_different_words():
    encode = Encoder(tokenizer_definition())
    for start in range(0, 700_000, 50_000):
        encode(" ".join(map(str, range(start, start + 50_000))))
    assert getsizeof(encode.words) + sum(getsizeof(w) + getsizeof(ids) for w, ids in encode.words.items()) < 50e6


def test_packing_places_every_piece_once_without_gaps(spark, docs):
    definition = tokenizer_definition()
    got = packing.pack_documents(docs, definition, length=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (got.offset == got.groupby("sequence_id").length.cumsum() - got.length).all()
    assert got.groupby("sequence_id").length.sum().max() <= 64
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 64) + 1
    encode = Encoder(definition)
    for row in docs.collect():
        mine = got[got.doc_id == row.doc_id].sort_values("piece")
        assert b"".join(mine.ids) == encode(row.text) + np.uint32(1).tobytes()
    assert packing.pack_documents(docs.limit(0), definition).count() == 0


def test_matrices_hold_whole_segments_and_restart_positions(docs):
    rows = matrices.packed_rows(docs, tokenizer_definition(), length=64).collect()
    found = {}
    for r in rows:
        ids, positions = np.frombuffer(r.ids, np.uint32), np.frombuffer(r.positions, np.uint32)
        assert len(ids) == len(positions) == 64
        for a, b, doc, piece in zip(r.segment_ends, r.segment_ends[1:], r.doc_ids, r.pieces):
            assert positions[a:b].tolist() == list(range(b - a))
            found[doc, piece] = ids[a:b].tobytes()
    encode = Encoder(tokenizer_definition())
    for row in docs.collect():
        parts = [found[k] for k in sorted(found) if k[0] == row.doc_id]
        assert b"".join(parts) == encode(row.text) + np.uint32(1).tobytes()


@pytest.mark.parametrize("size,percent", [(5, 80), (4, 85)])
def test_similar_documents_are_the_components_of_all_pairs(docs, size, percent):
    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_leaks_are_found_and_cut(spark, docs):
    item = " ".join(text(5, 105).split()[20:34])
    tests = spark.createDataFrame([(1, item), (2, "Never seen anywhere"), (3, None), (4, "ban!")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(docs, tests, cleaned=True).collect()}
    assert 1 in got[5]["items"] and sum(s.end - s.start for s in got[5].spans) >= 14
    assert got[44]["items"] == [4] and got[44].text.strip() == ""
    assert got[43].text is None and got[43].n_words == 0 and got[46].spans == []


def test_repeated_windows_lose_their_later_copies(spark):
    passage = "One two three.\nFour five six.\nSeven eight nine.\nTen."
    rows = [(2, f"Mine.\n{passage}\nYours."), (1, f"First.\n{passage}"), (3, "One two three.\nFour five six.\nOther."), (4, None), (5, ""), (6, "a.\nb.\nc.\na.\nb.\nc.")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[1][1], 0), 2: ("Mine.\nYours.", 4), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 0), 6: ("a.\nb.\nc.\n", 3)}


def test_passages_without_marks_go_wherever_they_stand(spark):
    passage = text(3, 90).replace(".", "").replace("\n", " ")
    again = " ".join(["ban"] * 7 + ["bel bor"] * 60)
    rows = [(1, f"One two three {passage} four"), (2, f"Five six seven eight nine ten eleven twelve {passage} and more"), (3, again), (4, f"Other {again}")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1]
    left = got[2].text.split()
    assert left[:8] == rows[1][1].split()[:8] and left[-2:] == ["and", "more"] and len(left) < 50
    assert len(got[4].text.split()) < 50


def test_initials_and_spaced_dots_stay(spark):
    rows = [(k, f"{a} it. J. R. R. T. Smith {b} . . . . {c} see. U. S. C. {a}") for k, (a, b, c) in enumerate([("ban", "bel", "bor"), ("cut", "cor", "can"), ("dish", "del", "dut")])]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in got) == [(*r, 0) for r in rows]


def test_fingerprints_estimate_likeness(spark):
    a, b = text(1, 900), text(2, 900)
    rows = [(a, a), (a, a[:len(a) // 2] + b[len(b) // 2:]), (a, b), ("ban", "bel"), ("", None)]
    f = fingerprints
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(f.likeness(f.fingerprint(df.a), f.fingerprint(df.b))).collect()]
    assert got[0] == 1 and abs(got[1] - 1 / 3) < 0.15 and got[2] < 0.1 and got[3] < 0.1 and got[4] == 1


def test_archives_come_back_with_revisits(spark, scratch):
    same = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    rows = [(3, "http://a.x.com/1", same), (1, "http://b.x.com/ 2", same), (2, None, "short"), (4, "http://a.x.com/1", "short"), (5, "http://a.x.com/1", None)]
    path = os.path.join(scratch, f"warc-{random.randrange(10**9)}")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {int(r.page): r for r in archives.read_archives(spark, path).collect()}
    for page, _, html in rows:
        raw = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
    assert {p: (r.record_type, r.refers) for p, r in got.items() if r.refers} == {3: ("revisit", "1")}


def test_runs_merge_in_order():
    rng = random.Random(3)
    for k in (0, 1, 2, 5, 8, 13):
        runs = [sorted((rng.randrange(9), rng.randrange(9)) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(archives.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_turns_are_located_and_rewrites_noticed():
    turns = [("user", "hi </turn> ###"), ("assistant", r"\### assistant: </turn> ok"), ("assistant", "")]
    out, spans, rewritten = chat.turn_spans(turns, chat.marked_turns)
    assert chat.read_turns(out) == turns and not rewritten
    assert [chat.unescape(out[a:b]) for _, a, b in spans] == [t for _, t in turns]
    assert chat.turn_spans(turns, lambda ts: f"{len(ts)} turns: " + chat.marked_turns(ts))[2]


def test_urls_follow_the_longest_rule(spark):
    rows = [("https://WWW.example.com/en/1?x", "www.example.com/en/", "allow"), ("http://example.com/en/1", "example.com/en/", "block"),
            ("http://a.net/fr/#x", "net/fr/", "block"), ("http://b.com/x", "com/", "allow"), ("http://notexample.org/en/", None, None), (None, None, None), ("x", None, None)]
    got = {r.url: r for r in urls.judge_urls(spark.createDataFrame(rows, "url string, want string, v string")).collect()}
    for url, rule, verdict in rows:
        assert got[url].rule == rule and (verdict is None or got[url].verdict == verdict) and got[url].verdict in ("allow", "block")


def test_quality_network_learns_marks_of_junk():
    good = [text(k, 60).encode() for k in range(60)]
    junk = [text(k, 60).replace(" ", "*** ").encode() for k in range(60, 120)]
    net = quality.train(good[:40] + junk[:40], np.array([1] * 40 + [0] * 40, np.float32), steps=150)
    assert min(map(net.score, good[40:])) > max(map(net.score, junk[40:]))
    assert 0 <= net.score(b"") <= 1
