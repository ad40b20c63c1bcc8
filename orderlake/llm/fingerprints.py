"""Order-sensitive fingerprints of texts: order MinHash in DataFrame functions.

A text is a list of runs of three words, each with the number of its earlier
occurrences, so repeated runs count as often as they occur.  The runs fall into
slots by their hash; in each slot the two least are kept, put back into text
order and hashed together.  Two texts agree in a slot only if they have the same
least runs there in the same order, so moving passages about lowers their
likeness, as it raises their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table

SLOT_BITS, PLACE_BITS = 6, 26
_PLACE = (1 << PLACE_BITS) - 1


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the array ``name``: a hash for each slot that has a run, its slot in the highest bits.

    Null, empty and blank texts have an empty array.  Equal texts have equal arrays.
    Each step is a column of its own, so that later steps do not evaluate it again.
    """
    w, s, r, p = (f"__{name}_{x}" for x in "wsrp")
    place = lambda i: i.cast("long").bitwiseAND(F.lit(_PLACE))
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda x: x != "")
    df = df.withColumn(w, F.transform(words, lambda x: F.xxhash64(x)))
    # Runs with their places, equal runs side by side.
    run = lambda x, i: F.xxhash64(x, F.get(F.col(w), i + 1), F.get(F.col(w), i + 2))
    df = df.withColumn(s, F.sort_array(F.transform(w, lambda x, i: F.shiftleft(F.shiftrightunsigned(run(x, i), PLACE_BITS), PLACE_BITS).bitwiseOR(place(i)))))
    same = lambda x, y: F.shiftright(x, PLACE_BITS) == F.shiftright(y, PLACE_BITS)
    starts = F.filter(F.transform(s, lambda x, i: F.when((i == 0) | ~same(x, F.get(F.col(s), i - 1)), i)), lambda i: i.isNotNull())
    df = df.withColumn(r, starts)
    # Each occurrence gets a hash of its own, below its slot and above its place.
    numbered = lambda x, n: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.shiftright(x, PLACE_BITS), n), PLACE_BITS + 1), PLACE_BITS).bitwiseOR(x.bitwiseAND(F.lit(_PLACE)))
    upto = lambda k: F.coalesce(F.get(F.col(r), k + 1), F.size(s))
    df = df.withColumn(p, F.sort_array(F.flatten(F.transform(r, lambda i, k: F.transform(F.slice(F.col(s), i + 1, upto(k) - i), numbered)))))
    slot = lambda x: F.shiftright(x, 63 - SLOT_BITS)
    rank = lambda x: F.shiftright(x, PLACE_BITS)
    at = lambda i: F.get(F.col(p), i)

    def joint(x: Column, i: Column) -> Column:
        y = at(i + 1)
        pair = F.when(slot(y) != slot(x), F.xxhash64(rank(x))).when(y.isNull(), F.xxhash64(rank(x))).when(
            x.bitwiseAND(F.lit(_PLACE)) < y.bitwiseAND(F.lit(_PLACE)), F.xxhash64(rank(x), rank(y))).otherwise(F.xxhash64(rank(y), rank(x)))
        return F.when((i == 0) | (slot(x) != slot(at(i - 1))), F.shiftleft(slot(x), 32).bitwiseOR(F.shiftrightunsigned(pair, 32)))

    return df.withColumn(name, F.filter(F.transform(p, joint), lambda x: x.isNotNull())).drop(w, s, r, p)


def likeness(a: str, b: str) -> Column:
    """The share of slots in which two sketches agree, 0 to 1; 1 for two empty ones."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(sketch: str) -> Column:
    """A sketch as ten hexadecimal digits per slot."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 10, "0")), "")


def with_next(docs: DataFrame, columns: list[str], rows_per_part: int = 5_000) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document that follows by ``doc_id``; the first follows the last.

    Ids are cut into ranges, and each range also gets the first document of the
    range after it, so every neighbour is found inside one range and no task
    sorts more than a range.  Documents without an id come first; those with
    equal ids follow each other by text.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    ids = docs.select(key.alias("key"))
    parts = max(1, -(-ids.count() // rows_per_part))
    cuts = sorted(set(ids.select(F.col("key").cast("double").alias("key")).approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    part = lambda k: F.size(F.filter(F.lit(cuts or None).cast("array<double>"), lambda c: c <= k)) if cuts else F.lit(0)
    firsts = sorted((r.part, r.first) for r in ids.groupBy(part(F.col("key")).alias("part")).agg(F.min("key").alias("first")).collect())
    if not firsts:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    guests = F.create_map(*(F.lit(x) for (before, _), (_, first) in zip([firsts[-1], *firsts], firsts) for x in (first, before)))
    rows = docs.withColumn("__key", key)
    own = F.struct(part(F.col("__key")).alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.element_at(guests, F.col("__key")).cast("int").alias("part"), F.lit(True).alias("guest"))
    rows = rows.withColumn("__in", F.explode(F.filter(F.array(own, guest), lambda x: x["part"].isNotNull())))
    following = "PARTITION BY __in.part ORDER BY __in.guest, __key, text"
    return (rows.select("*", *(F.expr(f"lead({c}) OVER ({following})").alias(f"next_{c}") for c in columns))
            .where("not __in.guest").drop("__key", "__in"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half is the next document's beginning."""
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_sketch(docs, "text", "sketch"), ["text", "sketch"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half)))
    docs = with_sketch(docs.select("doc_id", n.cast("long").alias("n_chars"), "edited", "sketch", "next_sketch"), "edited", "edited_sketch")
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("sketch").alias("fingerprint"),
                       as_text("edited_sketch").alias("edited_fingerprint"), likeness("sketch", "edited_sketch").alias("near_edited"),
                       likeness("sketch", "next_sketch").alias("near_next"))
