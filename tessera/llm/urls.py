"""Allowing and blocking URLs by rules, and by a model on character n-grams where no rule fits."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus_table

#: Host and path prefix, and what happens to the URLs below them; the longest rule that fits decides.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
FEATURES = 1 << 16
GRAMS = (2, 3, 4, 5)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's path, or null."""
    def fits(rule: str) -> Column:
        domain, slash, below = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + below)
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0]))), F.lit(None).cast("string"))


def url_features(host: str, path: str) -> np.ndarray:
    """Hashed character n-grams of host and path, told apart by a mark before each part."""
    found = set()
    for mark, part in ((b"h^", host), (b"p^", path)):
        raw = mark[1:] + part.encode("utf-8", "replace") + b"$"
        found.update(zlib.crc32(raw[k:k + n], mark[0]) % FEATURES for n in GRAMS for k in range(len(raw) - n + 1))
    return np.fromiter(found, np.int64, len(found))


def fit_urls(labelled: DataFrame, most_rows: int = 4000, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression for ``blocked``, from a small table of host, path and blocked.

    Uses the ``most_rows`` distinct rows with the smallest hashes, so every run has the
    same sample and a busy host counts once a page.  Without rows nothing is blocked.
    """
    rows = labelled.select("host", "path", "blocked").distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(most_rows).collect()
    weights, offset = np.zeros(FEATURES), 0.0
    if not rows:
        return weights, -1.0
    features = [url_features(r["host"], r["path"]) for r in rows]
    sizes = np.array([len(f) for f in features])
    column, row, wanted = np.concatenate(features), np.repeat(np.arange(len(rows)), sizes), np.array([r["blocked"] for r in rows], float)
    value = (1 / np.sqrt(sizes))[row]
    squares = np.full(FEATURES, 1e-8)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column] * value, len(rows)) + offset, -30, 30))) - wanted
        slope = np.bincount(column, error[row] * value, FEATURES) / len(rows) + 1e-6 * weights
        squares += slope * slope
        weights -= 0.5 * slope / np.sqrt(squares)
        offset -= error.mean()
    return weights, offset


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, blocked_score and verdict (allow or block).

    The rule's verdict holds where one fits, otherwise the model's: block from a score of
    0.5.  The model learns from ``labelled`` (host, path, blocked), by default from pages
    that the rules decide.  A null URL, or one without ``://``, has an empty host and path
    and is judged like any other; columns of the names added here are replaced.
    """
    pages = pages.drop("host", "path", "rule", "blocked_score", "verdict")
    pages = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules), F.lit(None).cast("string"))
    if labelled is None:
        labelled = pages.where("rule IS NOT NULL").select("host", "path", (ruled == "block").cast("int").alias("blocked"))
    weights, offset = fit_urls(labelled)

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        def one(host: str, path: str) -> float:
            found = url_features(host, path)
            return float(1 / (1 + np.exp(-np.clip(weights[found].sum() / np.sqrt(len(found)) + offset, -30, 30))))
        for hosts, paths in parts:
            yield pd.Series([one(h, p) for h, p in zip(hosts, paths)], dtype=float)

    return (pages.withColumn("blocked_score", score("host", "path"))
            .withColumn("verdict", F.coalesce(ruled, F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow"))))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, judged by its URL."""
    return judge_urls(corpus_table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
