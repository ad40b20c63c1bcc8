"""The corpus operators against plain versions of themselves, on small made-up rows."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from orderlake.llm import (decontamination, fingerprints, language_id, main_text, near_duplicates, packing, token_counts,
                           toxicity, web_archive)
from orderlake.llm.word_ids import WordIds

DOCS = "doc_id long, text string"


def sentence(rng, n):
    return " ".join(rng.choice("abcdefgh") + rng.choice(["an", "or", "ith", "ure"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd texts, copies, near copies and a shared passage; made up for these tests."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    words = base.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in (3, 60, 119)]
    far = [" ".join("other" if i % 9 == k else w for i, w in enumerate(words)) for k in range(2)]
    return [None, "", "  \n ", "one", "two words", "two words", base, base, *near, *far, sentence(rng, 30) + " " + passage, passage + "\n" + sentence(rng, 40),
            sentence(rng, 3000), "é漢字 😀 İ " * 20]


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def test_token_counts_equal_the_library(docs, texts):
    model = token_counts.read_model(None, "piece_bpe_32k.model")
    counter = token_counts.PieceCounter(model, window=40, overlap=4)
    rng = random.Random(1)
    parts = ["a", "the", "ing", " ", "  ", "\n", "▁", "é", "漢", "😀", "<s>", "\x00", " A", "12", " " * 17]
    for text in ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(2000)]:
        assert counter.count(text) == len(counter.encoder.encode(text)), repr(text)
    counted = token_counts.count_tokens(docs, model).collect()
    assert [r.n_tokens for r in sorted(counted)] == [len(counter.encoder.encode(t or "")) for t in texts]


def test_new_words_of_many_texts_are_encoded_together():
    class Encoder:
        def __init__(self, encoder):
            self.encoder, self.calls = encoder, 0

        def encode(self, *args, **options):
            self.calls += 1
            return self.encoder.encode(*args, **options)

    counter = token_counts.PieceCounter(token_counts.read_model(None, "piece_bpe_32k.model"), remembered=500)
    rng = random.Random(2)
    texts = [None, "", " ", "  two  spaces "] + ["".join(rng.choices("abc  \n", k=60)) for _ in range(1_000)]
    expected = [len(counter.encoder.encode(t or "")) for t in texts]
    counter.encoder = Encoder(counter.encoder)
    assert counter.counts(texts) == expected and counter.encoder.calls < 10
    assert counter.counts(texts, together=50) == expected  # the memory overflows many times


def test_packing_keeps_every_id_and_wastes_no_sequence(docs, texts):
    definition = token_counts.read_model(None, "word_bpe_49k.json").decode()
    library = WordIds(definition).tokenizer
    found = packing.pack_documents(docs, definition, 256).toPandas()
    pieces = {(r.doc_id, r.start): r for r in found.itertuples()}
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        for at in range(0, len(ids), 256):
            piece = pieces.pop((doc_id, at))
            assert (piece.length, piece.ids_crc32) == (len(ids[at:at + 256]), zlib.crc32(np.array(ids[at:at + 256], "<u4").tobytes()))
    assert not pieces
    used = found.groupby("sequence_id")["length"].sum()
    assert used.max() <= 256 and len(used) <= -(-found["length"].sum() // 256) + 1
    placed = found.sort_values(["sequence_id", "offset"])
    assert (placed["offset"] == placed.groupby("sequence_id")["length"].cumsum() - placed["length"]).all()


def test_crossover_gives_a_whole_packing():
    rng = np.random.default_rng(3)
    sizes = np.sort(rng.integers(1, 100, 300))
    a, b = (packing.best_fit(sizes, rng.permutation(300), np.full(300, -1), 100) for _ in range(2))
    child = packing.crossover(sizes, a, b, 100, rng)
    assert child.min() >= 0 and np.bincount(child, weights=sizes).max() <= 100


def test_benchmark_passages_equal_a_plain_search(spark):
    rng = random.Random(2)
    words = lambda n: " ".join(rng.choice("xyz") for _ in range(n))
    items = [("a", words(14)), ("b", words(25)), ("c", "x y"), ("d", None), ("e", "?!")]
    rows = [(i, words(rng.randrange(60))) for i in range(60)] + [(60, None), (61, "Q q")]
    for block in (4_000_000, 20):
        found = decontamination.find_passages(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block)
        for row in found.collect():
            text, hit, named = (row.text or "").split(), set(), set()
            for item, passage in items:
                p = decontamination.words_of(passage)
                size = min(10, len(p))
                windows = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if p else set()
                for i in range(len(text) - size + 1):
                    if tuple(text[i:i + size]) in windows:
                        hit.update(range(i, i + size))
                        named.add(item)
            assert {w for s in row.hits.spans for w in range(s["first"], s["last"] + 1)} == hit
            assert set(row.hits["items"]) == named


def test_benchmark_passages_are_cut_out(spark):
    item = " ".join(f"item{chr(97 + i)}" for i in range(12))
    clean = " ".join(["plain", "words"] * 10)
    rows = [(1, None, "x"), (2, "", "x"), (3, clean, None), (3, clean, None), (4, f"{clean} {item} end", "y"), (5, f"a {item}", "y")]
    docs = spark.createDataFrame(rows, DOCS + ", hits string")
    left = decontamination.remove_passages(docs, spark.createDataFrame([("i", item)], "item_id string, text string"))
    assert left.dtypes == docs.dtypes and {r.hits for r in left.collect()} == {"x", "y", None}
    assert sorted((r.doc_id, " ".join((r.text or "").split())) for r in left.collect()) == [(1, ""), (2, ""), (3, clean), (3, clean), (4, clean + " end")]


def test_passages_are_cut_from_texts_with_capitals_and_accents(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    shown = [item, item.upper(), item.title()]
    rows = [(i, text.replace("[item]", shown[i % 3])) for i, text in enumerate(
        ["NASA ESA [item] tail END", "A Word before it [item] END after the LAST", "École ÀB été naïve İX [item] Ünder ß É", "X1Y2 Zz-Q [item], OK THEN so it IS"] * 3)]
    left = decontamination.remove_passages(spark.createDataFrame(rows, DOCS), spark.createDataFrame([("i", item)], "item_id string, text string"), coverage=1)
    assert {r.doc_id: r.text for r in left.collect()} == {i: text.replace(shown[i % 3], "") for i, text in rows}


def test_near_duplicate_components_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    found = sorted(near_duplicates.near_duplicate_components(docs).collect())
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), x) for s, x in zip(sets, label)]


def test_fingerprints(spark, docs, texts):
    found = fingerprints.with_sketch(docs, "text", "sketch")
    by_id = {r.doc_id: r.sketch for r in found.collect()}
    assert by_id[6] == by_id[7] and by_id[0] == by_id[1] == by_id[2] == []
    likeness = lambda a, b: len(set(by_id[a]) & set(by_id[b])) / len(by_id[a])
    assert likeness(6, 9) > 0.6 > likeness(6, 15)
    following = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, ["text"], rows_per_part=4).collect()}
    assert following == {i: texts[(i + 1) % len(texts)] for i in range(len(texts))}


def test_archives_give_back_every_page(spark, tmp_path):
    big = "<p>x\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = [(1, "http://a.org/ b", big), (2, None, big), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (None, "u", "é")]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc")
    rows = web_archive.assemble_captures(web_archive.read_records(spark, f"{tmp_path}/warc")).collect()
    got = {r.metadata.page_id: (r.response.type, r.response.refers_to, r.response.payload_digest, r.response.payload and bytes(r.response.payload)) for r in rows}
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = page_id == 1
        assert got[page_id] == ("revisit" if revisit else "response", 2 if revisit else None, hashlib.sha1(data).hexdigest(), None if revisit else data)
    assert all(r.request is not None for r in rows)


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body><header>top</header><div class='sidebar x'>side</div><{0}><h1>Title {1}</h1><p>One &amp; <b>two<br>three"
            "<p>Four\n five</p><div class='comments'>reader</div><form>f</form></{0}><script>'</p>'</script><footer>end")
    rows = [(i, f"http://{tag}.org/{i}", page.format(tag, i)) for i, tag in enumerate(["article", "article", "div", "div"])] + [(4, None, None), (5, "x", "")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for row in found:
        assert row.text == (f"Title {row.page_id}\n\nOne & two three\n\nFour five" if row.page_id < 4 else "")


def pages_text(spark, pages):
    rows = [(i, f"http://one.org/{i}", page) for i, page in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_pages_of_a_host_can_have_different_templates(spark):
    pages = ["<body><article><p>first story</article>", "<body><div><p>second story</div>", "<body><section>third story</section>"]
    assert pages_text(spark, pages) == ["first story", "second story", "third story"]


def test_text_beside_the_largest_part_and_under_layout_names_stays(spark):
    long, short = "long part " * 13, "short part " * 6
    pages = [f"<body class='no-sidebar'><div><p>{long}</p></div><section><p>{short}</p></section>", "<body class='sidebar'><article class='post has-related related'><p>story</article>",
             "<body><article><div class='ad-free'>kept</div><div class='wide ad'>gone</div></article>"]
    assert pages_text(spark, pages) == [f"{long.strip()}\n\n{short.strip()}", "story", "kept"]


def test_text_that_all_pages_of_a_host_share_is_left_out(spark):
    long = "the same opening of more than eighty characters, which a comparison of whole texts must not stop at: "
    page = "<body><div>Menu of the site</div><article><div>Read our terms</div><p>{0}</p><p>Write to us</p></article>"
    stories = [f"{long}story {i}" for i in range(4)]
    assert pages_text(spark, [page.format(s) for s in stories]) == stories
    assert pages_text(spark, [page.format("copy")] * 4) == ["Read our terms\n\ncopy\n\nWrite to us"] * 4


def test_toxic_segments_and_labels():
    found = toxicity.segments([(0, 2.0), (1, 2.0), (50, 3.0), (52, 1.0)], 0.5)
    assert [(a, b) for a, b, _ in found] == [(0, 1), (50, 52)] and found[1][2] == pytest.approx(3.5)


def test_classifiers_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.toxic_documents(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    assert scored[scored.toxic == 1].predicted.mean() > 0.75 and scored[scored.toxic == 0].predicted.mean() < 0.02
    known = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    named = language_id.document_languages(spark, base).where("held_out").join(known, "doc_id").toPandas()
    assert (named.lang == named.lang_pred).mean() > 0.98


def language_runs(texts):
    """All discounted shares of a Kneser-Ney model with four characters, counted plainly."""
    counts = {4: Counter(("\0\0\0" + t)[i:i + 4] for t in texts for i in range(len(t)))}
    for size in (3, 2, 1):
        counts[size] = Counter(run[1:] for run in counts[size + 1])
    shares = {}
    for size, runs in counts.items():
        once, twice = (sum(n == k for n in runs.values()) for k in (1, 2))
        discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once + twice else 0.1
        for run, n in runs.items():
            shares[run] = (n - discount) / sum(m for other, m in runs.items() if other[:-1] == run[:-1])
    return shares


def plain_log_prob(shares, run):
    if not run:
        return -16 * math.log(2)
    rest = 1 - sum(s for other, s in shares.items() if len(other) == len(run) and other[:-1] == run[:-1])
    return math.log(shares.get(run, 0) + rest * math.exp(plain_log_prob(shares, run[1:])))


def test_language_models_against_plain_counts(spark):
    texts = {"x": ["abab abba", "baab ab", "cab"], "y": ["dodo odd", "od"]}
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang in texts for t in texts[lang])]
    models, _, _ = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for text in ["abba cab", "odd", "zebra do"]:
        for k, lang in enumerate(models.languages):
            shares = language_runs(texts[lang])
            cost = -sum(plain_log_prob(shares, ("\0\0\0" + text)[i:i + 4]) for i in range(len(text))) / len(text)
            assert models.entropies([text])[0, k] == pytest.approx(cost, rel=1e-4)
    # A much larger third language changes nothing for the others.
    rng = random.Random(5)
    large = [(100 + i, "".join(rng.choices("abcdefgh ", k=400)), "z") for i in range(200)]
    more, _, _ = language_id.learn(spark.createDataFrame(rows + large, "doc_id long, text string, lang string"))
    assert more.languages == ["x", "y", "z"]
    assert np.array_equal(more.entropies(["abba odd"])[:, :2], models.entropies(["abba odd"]))


def test_every_text_counts_for_how_language_scores_are_read(spark):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("abcd " if i % 2 else "cdef ", k=12)), "xy"[i % 2]) for i in range(2_600)]
    models, sharpness, limit = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    costs = models.entropies([text for _, text, _ in rows])
    right = [models.languages.index(lang) for _, _, lang in rows]
    own = costs[range(len(rows)), right]
    assert limit == pytest.approx(np.median(own) + 6 * (np.quantile(own, 0.75) - np.median(own)) + 0.1, abs=1e-3)
    fits = {s: np.log(language_id.posterior(costs, s)[range(len(rows)), right] + 1e-6).mean() for s in language_id.SHARPNESS}
    assert sharpness == max(fits, key=fits.get)
    # Texts without letters, and scores that are there already, change nothing.
    more = spark.createDataFrame(rows + [(3_000, None, "x"), (3_001, "12", "y"), (3_002, "", "x"), (3_003, "abc", None)], "doc_id long, text string, lang string")
    scored = more.select("doc_id", "lang", language_id.text_entropies(more, models).alias("entropies"))
    for docs in (more, scored):
        assert language_id.learn(docs, models)[1:] == (sharpness, pytest.approx(limit, abs=1e-3))
    found = [language_id.identify_language(docs, models, sharpness, limit).orderBy("doc_id").select("language.*").collect() for docs in (more, scored)]
    assert found[0] == found[1] and [r.name for r in found[0][-4:-1]] == ["und"] * 3


def test_each_document_is_scored_once_for_its_language(spark, tmp_path):
    # Made-up texts, some of them null, without letters or without a language.
    rows = [(i, None if i % 7 == 0 else "12" if i % 7 == 1 else ["the old dog ran", "der alte hund lief"][i % 2], [None, "en", "de"][i % 3 and i % 2 + 1])
            for i in range(400)]
    for name, docs in (("labelled", rows), ("unlabelled", [(i, text, None) for i, text, _ in rows])):
        spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = language_id.document_languages(spark, f"{tmp_path}/{name}")
        assert "text" not in found._jdf.queryExecution().analyzed().toString()
        right = {i: (["en", "de"][i % 2] if name == "labelled" and i % 7 > 1 else "und") for i, _, _ in rows}
        assert {r.doc_id: r.lang_pred for r in found.collect()} == right


def test_languages_without_labels_or_letters(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en"), (3, "12", None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        found = language_id.identify_language(docs, *language_id.learn(rows)).select("language.*").collect()
        assert [tuple(r) for r in found] == [("und", 0.0, True)] * 3
