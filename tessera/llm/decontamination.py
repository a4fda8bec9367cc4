"""Finding and cutting out passages of test sets with an FM-index per shard of the training data.

Each batch of documents is a shard.  Its words become numbers of the test set's
vocabulary, and only stretches made of that vocabulary and long enough for some
test phrase are indexed.  Phrases are searched backwards through ranks in a
wavelet matrix; sampled suffix positions say where they lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.tables import corpus_table, row_blocks, stored, tidy

#: Bytes as they count for words: letters in lower case, digits and everything beyond ASCII; the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Every suffix whose position is a multiple of this is sampled.
SAMPLED = 8
#: The test set is sent to every task, in blocks of so many bytes.
TEST_BYTES = 30_000_000


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit of the symbols a level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = symbols >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            one = symbols >> bit & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - start


class PhraseIndex:
    """An FM-index over stretches of word numbers; ``text`` holds a 0 before each stretch and at the end."""

    def __init__(self, text: np.ndarray, symbols: int):
        n = len(text)
        # each 0 ranks by its position, so suffixes differ by the end of their stretch at the latest
        rank = np.unique(np.where(text == 0, np.arange(n), text.astype(np.int64) + n), return_inverse=True)[1]
        step = 1
        while rank.max() < n - 1:
            after = np.concatenate([rank[step:] + 1, np.zeros(min(step, n), np.int64)])[:n]
            rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
            step *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        self.before = text[suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        self.ranks = WaveletMatrix(self.before, max(1, int(symbols).bit_length()))
        self.sampled = np.where((suffixes % SAMPLED == 0) | (self.before == 0), suffixes, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase; phrases stand at the right end of their rows."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for back in range(1, phrases.shape[1] + 1):
            at = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[at, -back]
            low[at] = self.first[symbol] + self.ranks.rank(symbol, low[at])
            high[at] = self.first[symbol] + self.ranks.rank(symbol, high[at])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions of suffixes: steps back through the text until a sampled one is met."""
        at, steps, found = suffixes.copy(), np.zeros(len(suffixes), np.int64), np.full(len(suffixes), -1)
        while (open_ := np.flatnonzero(found < 0)).size:
            known = self.sampled[at[open_]]
            found[open_] = np.where(known >= 0, known + steps[open_], -1)
            walk = open_[known < 0]
            symbol = self.before[at[walk]]
            at[walk] = self.first[symbol] + self.ranks.rank(symbol, at[walk])
            steps[walk] += 1
        return found


class TestPhrases:
    """All runs of ``window`` words of the test items; an item of fewer words is one phrase."""

    def __init__(self, items: list[tuple], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[k:k + window]), set()).add(item)
        self.owners = [sorted(x, key=str) for x in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.phrases = np.zeros((len(owners), window), np.int64)
        for row, p in enumerate(owners):
            self.phrases[row, window - len(p):] = p
        self.shortest = int(self.lengths.min()) if owners else 0

    def matches(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, phrase) of every occurrence in one shard of word numbers."""
        ids = np.concatenate([np.concatenate([[0], t]) for t in texts] + [[0]]).astype(np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids > 0, [False]]).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        keep = end - begin >= self.shortest
        begin, end = begin[keep], end[keep]
        if not len(begin):
            return (np.zeros(0, np.int64),) * 3
        sizes = end - begin + 1
        origin = np.repeat(begin - 1 - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        text = ids[origin]
        text[np.concatenate([[0], np.cumsum(sizes)[:-1]])] = 0
        index = PhraseIndex(np.append(text, 0), len(self.vocabulary))
        low, high = index.search(self.phrases, self.lengths)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(counts)), counts)
        suffix = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        at = origin[index.locate(suffix)]
        starts = np.cumsum([1] + [len(t) + 1 for t in texts])
        doc = np.searchsorted(starts, at, "right") - 1
        return doc, at - starts[doc], phrase


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(starts.tolist(), ends.tolist())):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans; what stood around a span stays apart by a line break."""
    raw = text.encode("utf-8", "replace")
    at = [m.span() for m in WORD.finditer(raw)]
    out, last = [], 0
    for a, b in spans:
        out.append(raw[last:at[a][0]])
        last = at[b - 1][1]
    return b"\n".join([*out, raw[last:]]).decode("utf-8", "replace")


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, cleaned: bool = False) -> DataFrame:
    """``docs`` with n_words, spans (merged word ranges that test items cover) and items (ids of those items).

    ``docs`` needs ``text``, ``benchmark`` ``item_id`` and ``text``.  With ``cleaned``,
    the spans are cut out of ``text``.  A null text has no words and stays null, a test
    item without words matches nothing, repeated rows are judged each by itself, and
    columns of the names added here are replaced.  A large test set is searched in blocks, one
    pass over the documents each, and what they find is merged.
    """
    added = {"n_words": "long", "spans": "array<struct<start:int,end:int>>", "items": f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"}
    found = docs.drop(*added).selectExpr("*", *(f"CAST(NULL AS {kind}) AS {name}" for name, kind in added.items()))
    blocks, waiting = row_blocks(benchmark.select("item_id", "text"), TEST_BYTES), None
    for block in blocks:
        if waiting is not None:
            found = stored(_searched(found, waiting, window, False), "leaks")
        waiting = block
    return _searched(found, waiting or [], window, cleaned)


def _searched(docs: DataFrame, block: list, window: int, cleaned: bool) -> DataFrame:
    """``docs`` with what test items of one block cover added to its spans and items."""
    tests = TestPhrases([tuple(r) for r in block], window)
    item_type = to_arrow_type(docs.schema["items"].dataType)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = tests.vocabulary.get
        for batch in batches:
            texts = batch.column("text")
            ids = [np.array([number(w, 0) for w in words(t.as_py())], np.int32) for t in texts]
            spans = [[(s["start"], s["end"]) for s in x or []] for x in batch.column("spans").to_pylist()]
            items = [x or [] for x in batch.column("items").to_pylist()]
            if ids and tests.owners:
                doc, first, phrase = tests.matches(ids)
                order = np.argsort(doc, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else []:
                    k = doc[part[0]]
                    starts, ends = first[part], first[part] + tests.lengths[phrase[part]]
                    known = np.array(spans[k], np.int64).reshape(-1, 2)
                    spans[k] = merged(np.concatenate([starts, known[:, 0]]), np.concatenate([ends, known[:, 1]]))
                    items[k] = sorted({i for p in set(phrase[part].tolist()) for i in tests.owners[p]} | set(items[k]), key=str)
            columns = dict(zip(batch.schema.names, batch.columns))
            if cleaned:
                columns["text"] = pa.array([without(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, spans)], texts.type)
            columns["n_words"] = pa.array([len(x) for x in ids], pa.int64())
            columns["spans"] = pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            columns["items"] = pa.array(items, item_type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(tidy(judge), docs.schema)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word runs of benchmark items, and which items those are."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, corpus_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    ids = F.concat_ws(",", F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
