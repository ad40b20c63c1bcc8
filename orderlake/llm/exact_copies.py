"""Exact copies of texts, found through a persistent index of digests.

The index is a table with one row for each text known so far: the digest of the
text without white space and the document that keeps it.  It is bucketed by
digest and sorted within buckets, so a new batch of documents meets it in a
sort-merge join for which only the batch is shuffled.  Texts that the index
lacks are appended to it; nothing that it holds is written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, saved
from orderlake.session import work_dir

WHITE_SPACE = " \t\n\x0b\f\r"
# A text is common when more than this part of a batch has it, so there are at most as many common texts.
COMMON = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as lower-case hex; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def open_index(spark: SparkSession, name: str, path: str, id_type: str = "bigint", buckets: int = 64) -> str:
    """Makes the index at ``path`` known to the session as table ``name``; a folder without files is an empty index.

    The files carry the whole index, so any later session can open it again,
    with the same number of buckets.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def index_texts(docs: DataFrame, index: str, batch: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds the texts of ``docs`` to ``index`` and tells, for each row, which document keeps its text.

    Result, one row per row of ``docs``: the id, ``keep_id``, ``group_size`` (rows of
    this batch with the text), ``kept`` and ``text_sha256``.  A text that the index
    knows stays with its earlier document.  Of equal new texts the one with the
    most characters stays, then the one with the least id; an id that is null comes
    last, and of rows alike in all this exactly one stays.  Null texts count as
    empty, and all empty texts as equal.  Other columns are not looked at.

    After a stop, run the batch again under the same name: texts that it had
    added already still count as its own.
    """
    spark, batch = docs.sparkSession, batch or uuid.uuid4().hex
    rows = saved(docs.select(F.col(id_col).alias("id"), F.unhex(text_digest(F.col(text_col))).alias("digest"),
                             F.coalesce(F.char_length(text_col), F.lit(0)).alias("n_chars"),
                             F.monotonically_increasing_id().alias("row")), "text_digests")
    first = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id", "row")
    groups = saved(rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min_by(F.struct("id", "row"), first).alias("best")), "text_groups")

    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    known = spark.table(index)
    fresh = groups.join(known.hint("merge"), "digest", "left_anti")
    # One file for each bucket, whatever the number of tasks that found the new texts.
    (fresh.select("digest", F.col("best.id").alias("keep_id"), F.lit(batch).alias("batch"))
     .repartition(buckets, "digest").write.insertInto(index))

    spark.catalog.refreshTable(index)
    owners = groups.join(spark.table(index).hint("merge"), "digest").select(
        "digest", "group_size", "keep_id", F.when(F.col("batch") == batch, F.col("best.row")).alias("keep_row"))
    return _with_owner(rows, saved(owners, "text_owners")).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _with_owner(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Each row with the group of its digest.  Common texts, such as the empty one, are
    few by definition and are broadcast, so that their rows stay where they are."""
    common = F.col("group_size") * COMMON > rows.count()
    frequent = F.broadcast(owners.where(common))
    rest = rows.join(frequent, "digest", "left_anti").join(owners.where(~common), "digest")
    return rows.join(frequent, "digest").unionByName(rest)


def new_documents(docs: DataFrame, marked: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that :func:`index_texts` marked as kept, with their own columns.

    Rows are told apart by id, so those that share an id stay or go together.
    """
    kept = marked.where("kept").select(F.col(id_col).alias("__kept_id")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("__kept_id")), "left_semi")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the document that keeps its text, and how many share it.  All documents enter an empty index."""
    root = work_dir(spark, "digest_index")
    index = open_index(spark, f"text_index_{uuid.uuid4().hex}", root)
    return index_texts(read_table(spark, base, "documents"), index)
