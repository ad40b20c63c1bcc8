"""Exact copies through the digest index, against a plain grouping of small made-up rows."""

import hashlib
import re
import uuid
from collections import defaultdict

import pytest

from orderlake.llm import exact_copies

DOCS = "doc_id long, text string, digest string, kept string"
ROWS = [(1, "a b"), (2, "ab"), (3, "a\t b"), (4, "ab "), (5, None), (6, ""), (7, " \n\r"), (8, "x" * 50000), (9, "x" * 49999 + " x"),
        (10, "é b"), (11, "éb "), (12, "A b")]


@pytest.fixture
def index(spark, tmp_path):
    return exact_copies.open_index(spark, f"texts_{uuid.uuid4().hex}", str(tmp_path / "index"), buckets=4)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], DOCS)


def plain(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {doc_id: (min(found)[1], len(found), doc_id == min(found)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, found in groups.items() for _, doc_id in found}


def test_copies_equal_a_plain_grouping(spark, index):
    found = exact_copies.index_texts(frame(spark, ROWS), index).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(ROWS) and len(found) == len(ROWS)


def test_later_batches_meet_the_index(spark, index):
    exact_copies.index_texts(frame(spark, ROWS[:6]), index, "first")
    again = exact_copies.index_texts(frame(spark, [(20, "a    b"), (21, "new"), (22, "n ew"), (23, None)]), index, "second")
    assert {r.doc_id: (r.keep_id, r.kept) for r in again.collect()} == {20: (3, False), 21: (22, False), 22: (22, True), 23: (5, False)}
    left = exact_copies.new_documents(frame(spark, [(21, "new"), (22, "n ew")]), again)
    assert [tuple(r) for r in left.collect()] == [(22, "n ew", "own", "own")]
    assert spark.table(index).count() == 4 and spark.table(index).select("digest").distinct().count() == 4


def test_a_batch_can_run_again(spark, index):
    first = exact_copies.index_texts(frame(spark, ROWS), index, "batch").collect()
    assert sorted(exact_copies.index_texts(frame(spark, ROWS), index, "batch").collect()) == sorted(first)


def test_repeated_rows_and_null_ids_leave_one_row(spark, index):
    found = exact_copies.index_texts(frame(spark, [(None, "a"), (7, "a"), (7, "a"), (None, "b"), (None, "b")]), index).collect()
    assert sorted((r.text_sha256[:4], r.keep_id or 0, r.kept) for r in found) == sorted(
        [("ca97", 7, False), ("ca97", 7, True), ("ca97", 7, False), ("3e23", 0, True), ("3e23", 0, False)])


def test_an_empty_table_gives_no_rows(spark, index):
    assert exact_copies.index_texts(frame(spark, []), index).count() == 0 and spark.table(index).count() == 0


def test_the_index_is_joined_without_a_shuffle_of_its_own(spark, index):
    exact_copies.index_texts(frame(spark, ROWS), index)
    plan = frame(spark, ROWS).selectExpr("unhex(digest) AS digest").join(spark.table(index).hint("merge"), "digest", "left_anti")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and text.count("Exchange") == 1
