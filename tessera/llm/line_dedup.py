"""Removing repeated passages: every three consecutive lines that stood earlier in the corpus go."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus_table, packed, stored, unpacked

#: A word with the white space around it.
WORD = r"\s*+\S++\s*+"
#: White space that does not end a line.
SPACES = " \t\r\f\v"
#: So many words at least lie between the end of a line inside a paragraph and the nearest other end.
NEAR = 4
#: Where a few words repeat for longer than two such stretches, no neighbour ranks lowest, and a line ends after each stretch.
STRETCH = 12


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text, which make up the text again when joined."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def ranks(words_: Column, text: Column) -> Column:
    """A number for each word: 62 bits of its hash, less 2^62 at the end of a sentence, or 2^63 before a line break."""
    def rank(word: Column) -> Column:
        hashed = lambda w: F.shiftrightunsigned(F.xxhash64(w), 2)
        ends = reduce(Column.__or__, (word.endswith(mark) for mark in ".!?"))
        return (F.when(word.contains("\n"), hashed(F.btrim(word, F.lit(SPACES + "\n"))).bitwiseOR(F.lit(-2**63)))
                .when(ends, hashed(word).bitwiseOR(F.lit(-2**62))).otherwise(hashed(word)))
    # most texts have no white space but spaces and line breaks, and plain spaces are taken off much faster
    others = reduce(Column.__or__, (text.contains(c) for c in SPACES.strip(" ")))
    trimmed = F.when(others, F.transform(words_, lambda w: F.btrim(w, F.lit(SPACES)))).otherwise(F.transform(words_, lambda w: F.trim(w)))
    return F.transform(trimmed, rank)


def line_ends(ranks_: Column) -> Column:
    """How many words of a text there are up to the end of each of its lines.

    A line ends at a line break, and inside a paragraph after each word that ranks
    lowest among its neighbours, where ends of sentences come before other words.  So
    the words around it alone decide on an end, and all copies of a passage are cut alike
    wherever they stand; and initials or a spaced ellipsis are no lines of their own.
    """
    def ends(r: Column) -> Column:
        # nearest neighbours first, as most words fall behind one of them; at the edges of a text a neighbour is missing
        before = [lambda rank, i, k=k: rank < F.get(r, i - k) for k in range(1, NEAR + 1)]
        after = [lambda rank, i, k=k: rank <= F.get(r, i + k) for k in range(1, NEAR + 1)]
        lowest = lambda rank, i: reduce(Column.__and__, (test(rank, i) for pair in zip(before, after) for test in pair))
        inner = F.array_compact(F.transform(r, lambda rank, i: F.when((rank < -2**62) | lowest(rank, i), i + 1)))
        return F.filter(F.array_distinct(F.concat(inner, F.array(F.size(r)))), lambda end: end > 0)

    def shortened(first: Column, size: Column) -> Column:
        end = first + size - 1
        return F.when(size > 2 * STRETCH, F.concat(F.sequence(first + STRETCH - 1, end - NEAR - 1, F.lit(STRETCH)), F.array(end))).otherwise(F.array(end))

    return bound(bound(ranks_, ends), lambda x: F.flatten(by_line(x, shortened)))


def by_line(ends: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(first, size)`` for each line: the place of its first word, from 1, and how many it has."""
    before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
    return F.transform(ends, lambda end, i: use(before(i) + 1, end - before(i)))


def lines(text: Column) -> Column:
    """For each line a hash of its words, whatever white space is between and behind them, and how many bytes it takes."""
    def line(w: Column, r: Column) -> Callable[[Column, Column], Column]:
        # the last word's rank also tells what follows it
        return lambda first, size: F.struct(F.xxhash64(F.slice(r, first, size - 1), F.shiftleft(F.get(r, first + size - 2), 2)).alias("hash"),
                                            F.octet_length(F.array_join(F.slice(w, first, size), "")).alias("bytes"))
    return bound(words(text), lambda w: bound(ranks(w, text), lambda r: bound(line_ends(r), lambda ends: by_line(ends, line(w, r)))))


def windows(found: DataFrame) -> DataFrame:
    """One row per three consecutive lines of a text: where they start, and two hashes of them."""
    h = F.col("lines.hash")
    threes = F.transform(F.slice(h, 3, F.size(h)), lambda c, i: F.struct(F.get(h, i).alias("a"), F.get(h, i + 1).alias("b"), c.alias("c")))
    three = found.where("size(lines) > 2").select("doc_id", "version", F.posexplode(threes).alias("at", "w"))
    return three.select("doc_id", "version", "at", F.xxhash64("w.a", "w.b", "w.c").alias("h1"), F.hash("w.c", "w.a", "w.b").alias("h2"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines of any three-line window that occurs earlier, with removed_lines beside them.

    ``docs`` needs ``doc_id``, which names a document, and ``text``.  Earlier means in a
    document with a smaller doc_id, or further up in the same one; of a passage in many
    documents the first copy stays.  Windows overlap, so a repeated passage goes as a
    whole.  Texts of fewer than three lines, empty and null texts, and rows without a
    doc_id stay as they are.  Rows that repeat a doc_id are versions of one document: none is earlier
    than another, so equal rows keep the same lines.  A removed_lines column of the input is replaced.
    """
    rows = packed(docs, "doc_id", "text").withColumn("version", F.xxhash64("text"))
    found = stored(rows.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "version", lines(F.col("text")).alias("lines")), "lines")
    all_ = windows(found)
    firsts = stored(all_.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-windows")
    # in the document that has a window first, its first copy stays: it leads its hashes in order of place
    own = F.when(F.col("doc_id") == F.col("first"), F.struct("h1", "h2"))
    places = all_.join(firsts, ["h1", "h2"]).groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct(own.alias("own"), "at"))).alias("places"))
    later = F.filter("places", lambda x, i: x["own"].isNull() | ((i > 0) & F.get("places", i - 1)["own"].eqNullSafe(x["own"])))
    covered = places.select("doc_id", "version", F.array_sort(F.array_distinct(later["at"])).alias("starts")).where(F.size("starts") > 0)
    gone = F.aggregate(F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))), F.lit(0), lambda n, x: n + x)
    cuts = covered.join(found, ["doc_id", "version"]).select("doc_id", "version", gone.alias("removed_lines"), kept_parts(F.col("starts"), F.col("lines.bytes")).alias("parts"))
    left = (rows.join(cuts.dropDuplicates(["doc_id", "version"]), ["doc_id", "version"], "left")
            .withColumn("text", F.when(F.col("parts").isNull(), F.col("text")).otherwise(only_parts(F.col("text"), F.col("parts"))))
            .withColumn("removed_lines", F.coalesce("removed_lines", F.lit(0))))
    return unpacked(left, docs.columns, "removed_lines")


def kept_parts(starts: Column, sizes: Column) -> Column:
    """Where the lines that none of the windows beginning at ``starts`` covers lie in the text: first byte, from 1, and length."""
    total = lambda x: F.aggregate(x, F.lit(0), lambda n, size: n + size)

    def parts(x: Column) -> Column:
        # from the end of each window, and from the text's start, to the next window
        ends, nexts = F.concat(F.array(F.lit(0)), F.transform(x["starts"], lambda s: s + 3)), F.concat(x["starts"], F.array(F.size(x["sizes"])))
        left = F.filter(F.zip_with(ends, nexts, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lambda gap: gap["a"] < gap["b"])
        return F.transform(left, lambda gap: F.struct((total(F.slice(x["sizes"], 1, gap["a"])) + 1).alias("at"), total(F.slice(x["sizes"], gap["a"] + 1, gap["b"] - gap["a"])).alias("bytes")))

    return bound(F.struct(starts.alias("starts"), sizes.alias("sizes")), parts)


def only_parts(text: Column, parts: Column) -> Column:
    return bound(text.cast("binary"), lambda raw: F.array_join(F.transform(parts, lambda p: F.substring(raw, p["at"], p["bytes"]).cast("string")), ""))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of three or more lines that stand earlier in the corpus."""
    docs = corpus_table(spark, folder, "documents")
    return drop_repeated_lines(docs).select("doc_id", "text", "removed_lines")
