"""Spelling variants: words that are one edit apart, and the common form behind a rare one.

Near words are found by composing finite-state machines: the minimised acceptor
of the vocabulary, a transducer that makes exactly one edit, and the acceptor
again.  The pairs are enumerated part by part.  Two words that differ at one
place agree before and after it, so words are grouped by one half of their
letters, which fixes the state that the composition starts from, and only the
other half goes through the machines.  A group that is still large is halved
again, until it fits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import saved

RUN = re.compile("[A-Za-zÀ-ÿ]+")
GROUP = ["shorter", "prefix", "suffix"]
NEAR = "word string, n long, n_near long, form string, form_n long"


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 7, held: int = 200_000) -> DataFrame:
    """``word, n``: how often each word of at least ``min_letters`` letters occurs in all texts.

    Words are runs of Latin letters with A-Z in lower case; null and empty texts
    have none.  A task holds about ``held`` words at a time and then hands on
    its counts, which Spark adds up.
    """
    long_run = re.compile("[a-zÀ-ÿ]{%d,}" % min_letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    words.update(long_run.findall(text.encode().lower().decode()))  # bytes know only A-Z as capitals
                if len(words) > held:
                    yield pd.DataFrame(words.items(), columns=["word", "n"])
                    words.clear()
        yield pd.DataFrame(words.items(), columns=["word", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Acceptor:
    """Minimised acceptors that share their states; a state is a number, its arcs lead to states by letter.

    Each accepts words of one length, so a state without arcs is a final one.
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.known: dict[tuple, int] = {}

    def add(self, words: list[str]) -> int:
        """The start state for ``words``, which are sorted and of equal length."""
        open_arcs: list[list[tuple[str, int]]] = [[]]
        last = ""
        for word in [*words, ""]:
            same = 0
            while same < len(word) and same < len(last) and word[same] == last[same]:
                same += 1
            while len(open_arcs) > same + 1:  # no later word passes through these states
                state = self._state(open_arcs.pop())
                open_arcs[-1].append((last[len(open_arcs) - 1], state))
            open_arcs.extend([] for _ in word[same:])
            last = word
        return self._state(open_arcs[0])

    def _state(self, arcs: list[tuple[str, int]]) -> int:
        found = self.known.setdefault(tuple(arcs), len(self.arcs))
        if found == len(self.arcs):
            self.arcs.append(dict(arcs))
        return found

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in exactly one letter, each pair once."""
        same = [(start, "")]
        while same:
            state, read = same.pop()
            arcs = list(self.arcs[state].items())
            for i, (a, after_a) in enumerate(arcs):
                same.append((after_a, read + a))
                for b, after_b in arcs[i + 1:]:
                    yield from self._both(after_a, after_b, read + a, read + b)

    def inserted(self, start: int, longer: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``start`` and one from ``longer`` that has one letter more, each pair once.

        The letter counts as inserted at the first place where the words differ;
        pairs for which that is the end of the shorter word come only with ``at_end``.
        """
        same = [(start, longer, "")]
        while same:
            state, other, read = same.pop()
            arcs, more = self.arcs[state], self.arcs[other]
            for extra, after in more.items():
                if extra in arcs:
                    same.append((arcs[extra], after, read + extra))
                if not arcs and at_end:
                    yield read, read + extra
                for letter in arcs.keys() & self.arcs[after].keys():
                    if letter != extra:
                        yield from self._both(arcs[letter], self.arcs[after][letter], read + letter, read + extra + letter)

    def _both(self, a: int, b: int, read_a: str, read_b: str) -> Iterator[tuple[str, str]]:
        """Pairs that go on alike from two states."""
        todo = [(a, b, read_a, read_b)]
        while todo:
            a, b, read_a, read_b = todo.pop()
            if not self.arcs[a] and not self.arcs[b]:
                yield read_a, read_b
            for letter in self.arcs[a].keys() & self.arcs[b].keys():
                todo.append((self.arcs[a][letter], self.arcs[b][letter], read_a + letter, read_b + letter))


def near_in_group(size: int, prefix: str, suffix: str, words: dict[str, int]) -> Iterator[tuple]:
    """Rows of ``NEAR`` for the words of one group; ``words`` maps what stands between prefix and suffix to n.

    The shorter word of a pair has ``size`` letters there.
    """
    machine = Acceptor()
    start, longer = (machine.add(sorted(w for w in words if len(w) == n)) for n in (size, size + 1))
    pairs = []
    if machine.arcs[start] or size == 0:
        pairs += machine.replaced(start)
        if machine.arcs[longer]:
            pairs += machine.inserted(start, longer, at_end=not suffix)
    near: dict[str, list] = {}
    for pair in pairs:
        for word, other in (pair, pair[::-1]):
            better = (-words[other], prefix + other + suffix)
            found = near.setdefault(word, [0, better])
            found[0] += 1
            found[1] = min(found[1], better)
    for word, (n_near, (n, form)) in near.items():
        yield prefix + word + suffix, words[word], n_near, form, -n


def _halved(rows: DataFrame) -> DataFrame:
    """Each row once for words that differ in the first half of ``middle`` and once for those that differ in the second."""
    half, extra = F.expr("size div 2"), F.char_length("middle") - F.col("size")
    first = F.struct((half).cast("int").alias("size"), F.col("prefix"), F.substring("middle", F.lit(1), half + extra).alias("middle"),
                     F.concat(F.substring("middle", half + extra + 1, F.char_length("middle")), "suffix").alias("suffix"))
    second = F.struct((F.col("size") - half).cast("int").alias("size"), F.concat("prefix", F.substring("middle", F.lit(1), half)).alias("prefix"),
                      F.substring("middle", half + 1, F.char_length("middle")).alias("middle"), F.col("suffix"))
    whole = F.struct("size", "prefix", "middle", "suffix")
    return rows.select("shorter", "n", F.inline(F.when(F.col("size") > 1, F.array(first, second)).otherwise(F.array(whole))))


def _groups(words: DataFrame, largest: int) -> DataFrame:
    """Every word in the groups where it can meet a near word, none of them larger than ``largest``.

    Ends, because words that agree in all places but one are only as many as there are letters.
    """
    letters = F.char_length("word")
    shorter = F.explode(F.when(letters > 1, F.array(letters, letters - 1)).otherwise(F.array(letters))).alias("shorter")
    rows = words.select("word", "n", shorter).select(
        "shorter", "n", F.col("shorter").alias("size"), F.lit("").alias("prefix"), F.col("word").alias("middle"), F.lit("").alias("suffix"))
    rows = saved(_halved(rows), "spelling_groups")
    while True:
        sizes = rows.where("size > 1").groupBy(*GROUP).count().where(F.col("count") > largest)
        # The largest first, so that what is broadcast stays small; the others follow in the next turn.
        large = saved(sizes.orderBy(F.desc("count")).limit(10_000).select(*GROUP), "spelling_large_groups")
        if large.isEmpty():
            return rows
        large = F.broadcast(large)
        rows = saved(rows.join(large, GROUP, "left_anti").unionByName(_halved(rows.join(large, GROUP, "left_semi"))), "spelling_groups")


def near_words(words: DataFrame, largest: int = 5_000) -> DataFrame:
    """``words`` (distinct ``word`` and ``n``) with ``n_near``, the number of words exactly one inserted,
    missing or replaced letter away, and the most frequent of these as ``form`` with its ``form_n``.

    Of equally frequent near words the least is the form.  Null and empty words are left out.
    """
    words = words.where("word <> ''").select("word", F.col("n").cast("long").alias("n"))

    def enumerate_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, size, members = None, 0, {}
        for batch in batches:
            found = []
            for *key, length, middle, n in zip(*(batch[c] for c in [*GROUP, "size", "middle", "n"])):
                if key != current:
                    if len(members) > 1:
                        found += near_in_group(size, current[1], current[2], members)
                    current, size, members = key, length, {}
                members[middle] = n
            yield pd.DataFrame(found, columns=["word", "n", "n_near", "form", "form_n"])
        if len(members) > 1:
            yield pd.DataFrame(near_in_group(size, current[1], current[2], members), columns=["word", "n", "n_near", "form", "form_n"])

    pairs = _groups(words, largest).repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(enumerate_pairs, NEAR)
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_n"))
    best = F.min_by(F.struct("form", "form_n"), F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form")))
    return (pairs.unionByName(alone).groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", "best.*"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for the words that have a form, following forms to the last.

    Each turn doubles the steps taken.  Forms are ever more frequent, so a chain is
    no longer than a count has digits and a few turns reach every end.
    """
    links = saved(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def group_variants(words: DataFrame, min_n: int = 2, times: int = 10) -> DataFrame:
    """Each word that occurs ``min_n`` times or more with its ``form`` and ``root``.

    The form is the most frequent near word, if it is at least ``times`` as frequent
    as the word; else ``form`` and ``form_n`` are null.  The root is where the forms
    of forms end, or the word itself.  Columns: ``word, form, root, n, n_near, form_n``.
    """
    if times < 2:
        raise ValueError("a form has to be more frequent than its variants")
    words = saved(words.where(F.col("n") >= min_n), "spelling_words")
    near = saved(near_words(words), "spelling_near_words")
    enough = F.col("form_n") >= times * F.col("n")
    chosen = near.select("word", F.when(enough, F.col("form")).alias("form"), "n", "n_near", F.when(enough, F.col("form_n")).alias("form_n"))
    return chosen.join(_roots(chosen.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
