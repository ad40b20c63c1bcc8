"""Benchmark passages in documents, found with a generalised suffix automaton.

The automaton holds every run of words of every benchmark item.  A document's
words are streamed through it once; the state after each word is the longest
run of benchmark words that ends there, so one pass tells which words lie in a
shared passage and which items it comes from.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, saved

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
HITS = "n_words long, spans array<struct<first:int, last:int>>, items array<string>"


def lowered(text: str) -> str:
    """``text`` with A-Z in lower case and every other character, and so every place, as it was."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    """Words with A-Z in lower case; no words in a null text."""
    return WORD.findall(lowered(text)) if text else []


class Passages:
    """A suffix automaton of all items; states are numbers, words are dictionary keys."""

    def __init__(self, items: list[tuple[str, list[str]]], window: int = 10):
        self.window = window
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.short: list[list[tuple[int, str]]] = [[]]  # whole items below the window, at the state that ends them
        self.vocabulary: set[str] = set()
        for item_id, words in items:
            self.vocabulary.update(words)
            last = 0
            for word in words:
                last = self._extend(last, word)
                self.items[last].add(item_id)
        # A state also stands for every longer run that ends with its own.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= window:
                self.items[self.link[state]] |= self.items[state]
        for item_id, words in items:
            if 0 < len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.short[state].append((len(words), item_id))
        self.shortest = min((len(w) for _, w in items if w), default=window)
        self.shortest = min(self.shortest, window)
        self.ends = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[state] = self.short[state] + self.ends[self.link[state]]

    def _state(self, length: int, link: int, moves: dict[str, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        self.short.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: str) -> int:
        """The state for exactly the runs of ``state`` followed by ``word``, apart from longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def scan(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (first, last) that lie in benchmark passages, and the items these come from."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        known, n, i = self.vocabulary, len(words), 0
        unknown = [-1, *(i for i, w in enumerate(words) if w not in known), n]
        for before, after in zip(unknown, unknown[1:]):
            if after - before > self.shortest:  # enough benchmark words in a row
                self._scan(words, before + 1, after, spans, found)
        return spans, found

    def _scan(self, words, first, stop, spans, found) -> None:
        state = matched = 0
        for i in range(first, stop):
            word = words[i]
            while word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state, matched = self.next[state][word], matched + 1
            covered = 0
            if matched >= self.window:
                covered = self.window
                exact = state
                while self.length[self.link[exact]] >= self.window:
                    exact = self.link[exact]
                found |= self.items[exact]
            for length, item_id in self.ends[state]:
                if length <= matched:
                    covered = max(covered, length)
                    found.add(item_id)
            if covered:
                begin = i - covered + 1
                while spans and spans[-1][1] >= begin - 1 and spans[-1][1] < i:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, i))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  block_bytes: int = 4_000_000) -> DataFrame:
    """``docs`` with ``hits``: its number of words, contaminated spans and the items they come from.

    A word is in a span when it lies in ``window`` consecutive words that an item
    also has; an item with fewer words counts as a whole.  Null and empty texts
    have no words.  Items are taken in blocks of about ``block_bytes``, one
    automaton at a time, so a benchmark of any size fits; a column ``hits`` of
    ``docs`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    docs = docs.withColumn("hits", F.from_json(F.lit(None).cast("string"), HITS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        passages = [(r.item_id, words_of(r.text)) for r in rows]

        @F.pandas_udf(HITS)
        def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            automaton = Passages(passages, window)
            for texts, before in batches:
                out = []
                for text, spans, found in zip(texts, before["spans"], before["items"]):
                    words = words_of(text)
                    more, named = automaton.scan(words)
                    spans = [(s["first"], s["last"]) for s in spans] if spans is not None else []
                    out.append((len(words), merged(spans + more), sorted(named.union(found if found is not None else ()))))
                frame = pd.DataFrame(out, columns=["n_words", "spans", "items"])
                frame["spans"] = [[{"first": a, "last": b} for a, b in s] for s in frame["spans"]]
                yield frame

        docs = docs.withColumn("hits", scan("text", "hits"))
        if block + 1 < blocks:
            docs = saved(docs, "decontamination")
    return docs


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Contaminated spans are cut out of a text.  A document is dropped when more
    than ``coverage`` of its words lie in such spans.  Other documents, and null
    texts, stay as they are; the columns stay the same.
    """
    kept = [F.col("__hits").alias(c) if c == "hits" else F.col(c) for c in docs.columns]  # a column hits of the caller's own
    docs = docs.withColumnRenamed("hits", "__hits")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.DataFrame) -> pd.Series:
        return pd.Series([without(t, [(s["first"], s["last"]) for s in spans]) if len(spans) else t
                          for t, spans in zip(texts, hits["spans"])], dtype="object")

    hit_words = F.aggregate("hits.spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    # Written first, so that a task never holds a scanning and a cutting Python worker
    # at once, and only texts with passages go through the second.
    found = saved(find_passages(docs, benchmark, window).where(hit_words <= coverage * F.col("hits.n_words")), "decontamination")
    hit = F.size("hits.spans") > 0
    return (found.where(~hit).select(kept)
            .union(found.where(hit).withColumn("text", cut("text", "hits")).select(kept)))


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the spans and what stands between them.

    Words are numbered as :func:`words_of` finds them."""
    places = [m.span() for m in WORD.finditer(lowered(text))]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:places[first][0]])
        at = places[last][1]
    return "".join([*kept, text[at:]])


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and the items these come from."""
    found = find_passages(read_table(spark, base, "documents").select("doc_id", "text"),
                          read_table(spark, base, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "hits.n_words", n_hit.alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("hits.items")), 256).alias("items_sha256"),
                        (F.size("hits.spans") > 0).alias("contaminated"))
