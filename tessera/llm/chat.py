"""Formatting conversations with any chat template and finding what each turn became in the output.

A template is a black box from turns to text.  Rendering one turn more at a time and
comparing the outputs shows where each turn lies, and whether the template rewrites
earlier turns, in which case a loss mask over the full output would be wrong.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]
MARKED = re.compile(r"### ((?:[^\\:#]|\\.)*): ((?:[^\\<#]|\\.|<(?!/))*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash before whatever could form a control string."""
    return re.sub(r"[\\#:]|(?<=<)/", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: ``### role: text</turn>`` and a line break per turn."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that the default template made ``formatted`` of."""
    return [(unescape(m[1]), unescape(m[2])) for m in MARKED.finditer(formatted)]


def turn_spans(turns: Sequence[Turn], template: Template) -> tuple[str, list[tuple[str, int, int]], bool]:
    """The full output, role and span of each turn's text in it, and whether a longer prefix rewrote an earlier output.

    A turn's output begins where the output without it ends.  Its text begins where two
    outputs part that differ in the first character of this text alone, and is as much
    longer than one character as the output is.  Spans that a rewrite touches are dropped.
    """
    before, spans, rewritten = template([]), [], False
    for k, (role, text) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(before):
            rewritten = True
            start = len(os.path.commonprefix([before, now]))
            spans = [s for s in spans if s[2] <= start]
        a, b = (template([*turns[:k], (role, probe)]) for probe in "xy")
        start = len(os.path.commonprefix([a, b]))
        spans.append((role, start, start + 1 + len(now) - len(a)))
        before = now
    return before, spans, rewritten


def format_conversations(conversations: DataFrame, template: Template = marked_turns, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (texts of ``learned_role``) and rewritten.

    ``conversations`` has conv_id, turn, role and text; further columns are ignored.  Turns
    stand in the order of turn, then role and text, nulls first; repeated rows are repeated
    turns.  A null role or text is empty.  Rows without a conv_id form one conversation.  A
    conversation is rendered as a whole, so it has to fit in a task's memory.  Where a
    template rewrites history, rewritten is true and the spans of what it rewrote are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, loss_spans array<struct<start:int,end:int>>, rewritten boolean")
    def render(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for turns in part:
                formatted, spans, rewritten = turn_spans([(t["role"], t["text"]) for t in turns], template)
                rows.append((formatted, [{"start": a, "end": b} for role, a, b in spans if role == learned_role], rewritten))
            yield pd.DataFrame(rows, columns=["formatted", "loss_spans", "rewritten"])

    return whole.select("conv_id", render("turns").alias("out")).select("conv_id", "out.*")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of what can be read back from formatted conversations: all turns, and the text under the loss mask."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, loss in zip(formatted, spans):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
            sha = lambda x: hashlib.sha256(x.encode("utf-8", "replace")).hexdigest()
            rows.append((len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), sha(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_conversations(conversations).select("conv_id", digest("formatted", "loss_spans").alias("d")).select("conv_id", "d.*")
