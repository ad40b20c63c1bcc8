"""Ranked lexical search: the best documents for each query text, with exact scores.

Documents are counted once into sparse vectors over the words that the queries
use.  A search task takes a slice of these vectors and makes a posting list for
each word.  Each list is clustered into blocks of similar documents, and each
block has a summary: for every word, the largest weight that any of its documents
gives it.  A query's score with the summary is a bound for the whole block, so
a block is skipped only when no document in it can reach the best found so far.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, saved

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BLOCK = 128  # documents in a block of similar ones, on average
CELLS = 8_000_000  # documents times words of a slice
STEPS = 255  # summaries round weights up to so many steps
TOP_WEIGHT = 1_000_000


def words_of(text: str | None) -> list[str]:
    """Words with only A-Z in lower case; none in a null text."""
    return WORD.findall(text.encode().lower().decode()) if text else []


def count_query_words(docs: DataFrame, columns: dict[str, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n, words, counts``: each document's length in words and the places in ``columns`` of the query
    words it has, with their counts.  Documents without any word are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, places, counts, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                found = Counter(map(columns.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                places.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(places))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (places, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), *lists], ["id", "n", "words", "counts"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, n long, words array<int>, counts array<int>").where("n > 0")


def weights(counts: np.ndarray, n_words: np.ndarray, n_docs: int, all_words: int) -> np.ndarray:
    """How much a word counts in a document: at most a million, more for repeats, less in long documents."""
    length = 75 + 25 * n_words * n_docs // all_words
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


class Postings:
    """The posting lists of a slice of documents in blocks of similar documents, with the blocks' summaries."""

    def __init__(self, docs: np.ndarray, words: np.ndarray, values: np.ndarray, n_docs: int, rarity: np.ndarray):
        n_words = len(rarity)
        self.values = np.zeros((n_docs, n_words), "f4")  # whole numbers up to a million are exact
        self.values[docs, words] = values
        rounded = np.ceil(self.values * (STEPS / TOP_WEIGHT)).astype("u1")
        # Documents are alike when they share rare words; a few random directions keep the angles between them.
        sketch = self.values @ (np.random.default_rng(0).standard_normal((n_words, 32)) * rarity[:, None]).astype("f4")
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9
        by_word = np.argsort(words, kind="stable")
        docs = docs[by_word]
        first = np.searchsorted(words[by_word], np.arange(n_words + 1))
        self.blocks: list[np.ndarray] = []
        self.of_word = [0]  # where the blocks of each word start
        summaries = []
        for start, end in zip(first, first[1:]):
            members = docs[start:end]
            if len(members) > BLOCK:
                leaders = sketch[members[::BLOCK]]
                nearest = np.argmax(sketch[members] @ leaders.T, axis=1)
                order = np.argsort(nearest, kind="stable")
                cuts = np.flatnonzero(np.diff(nearest[order])) + 1
                found = np.split(members[order], cuts)
            else:
                found = [members] if len(members) else []
            self.blocks += found
            summaries += [rounded[block].max(axis=0) for block in found]
            self.of_word.append(len(self.blocks))
        self.summaries = np.array(summaries, "u1").reshape(-1, n_words)

    def best_first(self, words: np.ndarray, factors: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Documents with their scores, a few blocks at a time, those of the highest bound first.

        The first value is that bound: neither these documents nor any later one score higher."""
        blocks = np.concatenate([np.arange(self.of_word[w], self.of_word[w + 1]) for w in words])
        bounds = self.summaries[np.ix_(blocks, words)] @ factors * (TOP_WEIGHT / STEPS * (1 + 1e-9))
        order = np.argsort(-bounds)
        fresh = np.ones(len(self.values), bool)
        for at in range(0, len(order), 8):
            docs = np.unique(np.concatenate([self.blocks[b] for b in blocks[order[at:at + 8]]]))
            docs = docs[fresh[docs]]
            fresh[docs] = False
            yield bounds[order[at]], docs, self.values[np.ix_(docs, words)].astype("f8") @ factors


class Best:
    """The ``k`` best documents of one query so far: highest score first, then least id."""

    def __init__(self, k: int):
        self.k, self.found = k, []

    @property
    def least(self) -> float:
        return self.found[-1][0] if len(self.found) == self.k else 1

    def add(self, ids: list, scores: np.ndarray) -> None:
        more = [(s, i) for s, i in zip(scores.tolist(), ids) if s >= self.least]
        self.found = sorted(self.found + more, key=lambda x: (-x[0], x[1]))[:self.k]


def _search_block(docs: DataFrame, queries: list, k: int, id_col: str, text_col: str) -> DataFrame:
    """``place, id, score``: for each of ``queries``, by its place, the best documents of every task."""
    counted = [Counter(words_of(text)) for _, text in queries]
    columns = {word: i for i, word in enumerate(sorted(set().union(*counted)))}
    vectors = saved(count_query_words(docs, columns, id_col, text_col), "search_vectors")
    n_docs, all_words = vectors.agg(F.count("*"), F.sum("n")).first()
    holding = dict(vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect())  # a row for each query word
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(columns))], "f8")
    wanted = [(np.array([columns[w] for w in c], int), np.array([rarity[columns[w]] * n for w, n in c.items()], "f8")) for c in counted]
    size = max(1, CELLS // max(1, len(columns)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in wanted]
        for batch in batches:
            kind = batch.schema.field("id").type
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                words, counts = part.column("words"), part.column("counts").flatten().to_numpy().astype("i8")
                per_doc = words.value_lengths().to_numpy()
                lengths = np.repeat(part.column("n").to_numpy(), per_doc)
                postings = Postings(np.repeat(np.arange(len(part)), per_doc), words.flatten().to_numpy(),
                                    weights(counts, lengths, n_docs, all_words), len(part), rarity)
                for (places, factors), top in zip(wanted, best):
                    if len(places):
                        for bound, found, scores in postings.best_first(places, factors):
                            if bound < top.least:
                                break  # and so for every other block
                            enough = scores >= top.least
                            top.add(part.column("id").take(pa.array(found[enough])).to_pylist(), scores[enough])
        rows = [(place, doc_id, int(score)) for place, top in enumerate(best) for score, doc_id in top.found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), kind, pa.int64()))], ["place", "id", "score"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.where("size(words) > 0 AND id IS NOT NULL").mapInArrow(search, f"place int, id {kind}, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = 250_000) -> DataFrame:
    """The ``k`` best of ``docs`` for each row of ``queries`` (``item_id``, ``text``).

    Result: ``item_id, rank, id, score``, best first, equal scores by ascending id.
    Only documents that share a word with the query and score above 0 are
    ranked.  Null and empty texts have no words; a document without an id counts in the
    statistics only.  Equal rows of ``queries`` count once.  Queries are taken in
    blocks of about ``block_bytes``, each with one pass over the documents.
    """
    spark = docs.sparkSession
    queries = saved(queries.select("item_id", "text").where("text <> ''").distinct(), "search_queries")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / block_bytes)
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, {id_col} {docs.schema[id_col].dataType.simpleString()}, score long"
    ranked = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = [tuple(r) for r in queries.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        if not rows:
            continue
        found = _search_block(docs, rows, k, id_col, text_col)
        order = [F.desc("score"), F.asc("id")]
        # The tasks' results for one query meet in two steps, so that many tasks do not all send to one.
        some = found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
        some = some.withColumn("rank", F.row_number().over(Window.partitionBy("place", "part").orderBy(*order))).where(F.col("rank") <= k)
        best = some.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(place, item_id) for place, (item_id, _) in enumerate(rows)],
                                      f"place int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked = ranked.unionByName(best.join(F.broadcast(names), "place").select("item_id", "rank", F.col("id").alias(id_col), "score"))
    return ranked


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """For each benchmark item the twenty documents that match its words best."""
    return rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
