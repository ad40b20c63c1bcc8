"""Ranked search against scores worked out one document at a time, on small made-up rows."""

import math
import random
import re

import numpy as np
import pytest

from orderlake.llm import ranked_search as S

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def plain(docs, items, k):
    texts = [(i, words(t)) for i, t in docs]
    texts = [(i, w) for i, w in texts if w]
    n_docs, total = len(texts), sum(len(w) for _, w in texts)
    out = set()
    for item_id, text in items:
        scored = []
        for doc_id, own in texts:
            m, score = 75 + 25 * len(own) * n_docs // total, 0
            for term in words(text):
                df = sum(term in w for _, w in texts)
                tf = own.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture
def rows():
    rng = random.Random(6)
    text = lambda n: " ".join(f"{rng.choice('aAéÉb')}{int(rng.paretovariate(0.7)) % 60}" for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! ."), (303, docs[5][1]), (304, docs[5][1]), (305, text(20000)), (None, docs[5][1])]
    return docs, [(i, text(rng.randrange(1, 25))) for i in range(12)] + [(12, None), (13, "unknown"), (14, "..."), (15, docs[5][1]), (15, docs[5][1])]


@pytest.mark.parametrize("block_bytes, cells", [(250_000, 8_000_000), (300, 2000)])
def test_ranks_equal_plain_scores(spark, rows, block_bytes, cells, monkeypatch):
    monkeypatch.setattr(S, "CELLS", cells)
    docs, items = rows
    found = S.rank_documents(spark.createDataFrame([(i, t, 7, 8) for i, t in docs], "doc_id long, text string, n int, id int"),
                             spark.createDataFrame(items, "item_id long, text string"), 20, block_bytes=block_bytes).collect()
    assert {tuple(r) for r in found} == plain(docs, set(items), 20) and len({tuple(r)[:2] for r in found}) == len(found)


def test_blocks_below_the_bound_are_skipped_and_no_document_is_lost():
    rng = np.random.default_rng(1)
    kinds = rng.integers(0, 8, 6000)  # documents of eight kinds, each with words of its own and ten common ones
    own = np.array([rng.choice(20, 16, replace=False) for _ in kinds]) + 10 + 20 * kinds[:, None]
    words_ = np.hstack([np.tile(np.arange(10), (6000, 1)), own])
    docs = np.repeat(np.arange(6000), 26)
    rarity = np.array([1.0] * 10 + [50.0] * 160)
    lists = S.Postings(docs, words_.ravel(), rng.integers(400_000, 900_000, docs.size), 6000, rarity)
    query = np.array([0, 1, 11, 12, 13])
    every = lists.values[:, query].astype("f8") @ rarity[query]
    seen, top = 0, S.Best(20)
    for bound, found, scores in lists.best_first(query, rarity[query]):
        assert (scores == every[found]).all() and (scores <= bound).all()
        if bound < top.least:
            break
        seen += len(found)
        top.add(found.tolist(), scores)
    assert top.found == sorted(((s, i) for i, s in enumerate(every)), key=lambda x: (-x[0], x[1]))[:20]
    assert seen < 2500


def test_empty_tables_give_no_rows(spark, rows):
    docs, items = (spark.createDataFrame(r, s) for r, s in zip(rows, ("doc_id long, text string", "item_id long, text string")))
    assert S.rank_documents(docs.limit(0), items).count() == 0 and S.rank_documents(docs, items.limit(0)).count() == 0
