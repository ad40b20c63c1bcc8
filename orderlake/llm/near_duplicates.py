"""Near-duplicate documents through an inverted join of signature coordinates.

A document's signature has coordinates that each fold the minima of a few
random orders of its word shingles, so two documents agree in a coordinate with
a known chance that rises steeply with their similarity.  Documents are posted
under every pair of coordinate and value, and those that meet are compared on
their whole shingle sets.

Components need no list of all similar pairs.  Equal sets are one node from the
start.  Of the others, each first meets only the most central document of the
postings it shares; groups of copies close up at that point.  Then only
documents that share enough postings and still lie in different components are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.remembered import remembered
from orderlake.llm.tables import portions, read_table, saved
from orderlake.operators.graph import connected_components

SHINGLE = 5
COORDINATES, FOLDED = 40, 6  # coordinates of a signature, random orders folded into each
MATCHES = 2  # coordinates that similar documents share: at 0.85, fewer happens to one pair in five million
_ODD = np.random.default_rng(20).integers(1, 2**63, COORDINATES * FOLDED + SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


REMEMBERED = 250_000  # words whose hashes a task keeps


class WordHashes(dict):
    """64-bit hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_hashes(text: str | None, words: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of all runs of five words, A-Z in lower case.

    White space is ASCII white space.  A text with fewer words has one shingle,
    and one without words has none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return np.empty(0, dtype=np.uint64)
    if len(words) > REMEMBERED:
        words.clear()
    h = np.fromiter(map(words.__getitem__, found), dtype=np.uint64, count=len(found))
    size = min(SHINGLE, len(h))
    total = np.full(len(h) - size + 1, size, dtype=np.uint64) * _ODD[-1]
    for i in range(size):
        total += h[i:len(h) - size + 1 + i] * _ODD[i]
    return np.unique(mixed(total))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The coordinates of each non-empty set, one row per set."""
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), COORDINATES), dtype=np.uint64)
    for k in range(COORDINATES * FOLDED):
        least = np.minimum.reduceat(joined * _ODD[SHINGLE + k], starts)
        out[:, k // FOLDED] = mixed(out[:, k // FOLDED] + least)
    return out


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, print_a, print_b, signature``; equal sets have equal prints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered("word hashes", WordHashes)
        for part in portions(batches):
            sets = [shingle_hashes(t, words) for t in part["text"].to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            signed = [None] * len(sets)
            for i, row in zip(full, signatures([sets[i] for i in full]).view(np.int64) if full else []):
                signed[i] = row
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"].cast(pa.int64()), "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
                "print_a": np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                "print_b": np.array([(s * s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                "signature": pa.array(signed, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, print_a long, print_b long, signature array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles`` with the whole sets."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered("word hashes", WordHashes)
        for part in portions(batches):
            found = [shingle_hashes(t, words).view(np.int64) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"].cast(pa.int64()), "shingles": pa.array(found, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``src, dst`` with the number of shingles they ``shared`` and the size of their ``joint`` set."""
    joined = (pairs.join(sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a")), "src")
              .join(sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b")), "dst"))
    counted = joined.select("src", "dst", F.size(F.array_intersect("a", "b")).alias("shared"), (F.size("a") + F.size("b")).alias("sizes"))
    return counted.select("src", "dst", "shared", (F.col("sizes") - F.col("shared")).alias("joint"))


def near_duplicate_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Documents are linked when their shingle sets share at least ``percent``
    (80 or more) of their union; ``component_id`` is the least id reachable and
    ``kept`` marks the document that has it.  Texts without words are linked
    with nothing.  Rows with the same id are one document.  A row without an id
    is kept and has no component.
    """
    signed = saved(sign(docs), "near_duplicates")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    # Equal sets: one node for all of them.
    nodes = saved(full.groupBy("n_shingles", "print_a", "print_b").agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("node")), "near_duplicates")
    same = full.join(nodes.select("n_shingles", "print_a", "print_b", "node"), ["n_shingles", "print_a", "print_b"]).select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))

    # Whoever shares MATCHES of all coordinates shares one of these.
    posted = nodes.select("node", F.posexplode(F.slice("signature", 1, COORDINATES - MATCHES + 1)).alias("place", "value"))
    shared = posted.groupBy("place", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    postings = saved(posted.join(shared, ["place", "value"]), "near_duplicates")
    met = postings.select(F.col("node").alias("doc_id")).distinct()
    sets = saved(shingle_sets(docs.select("doc_id", "text").join(met, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "near_duplicates")

    # First each node meets one other: the most central document it shares postings with,
    # which is the one that shares most with all.
    rank = postings.groupBy("node").agg(F.struct(F.sum("size").alias("size"), (-F.col("node")).alias("id")).alias("rank"))
    heads = postings.join(rank, "node").groupBy("place", "value").agg(F.max("rank").alias("head"))
    first = saved(postings.join(heads, ["place", "value"]).groupBy("node").agg(F.max("head").alias("head"))
                  .select(F.col("node").alias("src"), (-F.col("head.id")).alias("dst")).where("src <> dst"), "near_duplicates")
    first = saved(compared(first, sets), "near_duplicates")
    similar = 100 * F.col("shared") >= percent * F.col("joint")
    links = first.where(similar).select("src", "dst")
    labels = connected_components(links)

    # Then those that still lie apart, if they share enough postings.  Shingles
    # that no other of them has bound what a document can share with any.
    places = saved(postings.join(labels, "node", "left").select("place", "value", "node", F.coalesce("label", "node").alias("label")), "near_duplicates")
    apart = places.groupBy("place", "value").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("place", "value")
    open_places = saved(places.join(apart, ["place", "value"]), "near_duplicates")
    own = sets.join(open_places.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
    unshared = (own.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone")))
    sizes = (own.join(unshared, "doc_id", "left").select(F.col("doc_id").alias("node"), F.size("shingles").alias("size"), F.coalesce("alone", F.lit(0)).alias("alone"))
             .withColumn("most", F.col("size") - F.col("alone")).where(100 * F.col("most") >= percent * F.col("size")))
    candidates = open_places.join(sizes, "node").join(nodes.select("node", "signature"), "node")
    left, right = candidates.alias("l"), candidates.alias("r")
    most = F.least("l.most", "r.most")
    agreed = F.zip_with("l.signature", "r.signature", lambda x, y: x == y)
    enough = left.join(right, (F.col("l.place") == F.col("r.place")) & (F.col("l.value") == F.col("r.value")) & (F.col("l.label") < F.col("r.label"))
                       & (100 * most >= percent * (F.col("l.size") + F.col("r.size") - most))
                       & (F.array_position(agreed, True) == F.col("l.place") + 1)  # each pair once, at the first place it shares
                       & (F.size(F.filter(agreed, lambda same: same)) >= MATCHES)).select(F.col("l.node").alias("src"), F.col("r.node").alias("dst"))
    more = saved(compared(enough, sets).where(similar).select("src", "dst"), "near_duplicates")
    # Equal sets are stars already and only take over their node's component.
    joined = connected_components(links.union(more))
    labels = same.join(joined.withColumnRenamed("node", "dst"), "dst", "left").select(F.col("src").alias("node"), F.coalesce("label", "dst").alias("label")).distinct()
    component = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def remove_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component; texts without words all stay."""
    found = near_duplicate_components(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate component of every document, at a similarity of 0.85."""
    return near_duplicate_components(read_table(spark, base, "documents"), 85)
