"""Language identification with interpolated Kneser-Ney character models.

Characters are hashed to 16 bits, so four of them make one 64-bit number; the
counts of all four-character runs of the training texts give every lower order
too.  In a language's model each order is a sorted array of such numbers beside
their log probabilities.  A text gets the language under which its characters
cost the least on average.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, saved

ORDER = 4
UNKNOWN = "und"
SLICE = 1_000_000  # characters handled at a time
SHARPNESS = [0.5 * 2 ** k for k in range(10)]  # those that are tried
EDGE, GAP = 0, 1  # codes of a text's edge and of what stands between words


@cache
def letter_codes() -> np.ndarray:
    """A 16-bit code for every character: 2 or more for letters, else GAP."""
    codes = np.full(0x110000, GAP, dtype=np.uint16)
    letters = np.fromiter((i for i in range(0x110000) if chr(i).isalpha()), dtype=np.int64)
    codes[letters] = 2 + letters % 65_521
    codes[0] = EDGE
    return codes


def character_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each character of the texts, and the number of its text.

    Letters count in lower case and everything between two words as one gap.  Runs
    do not reach beyond their text.
    """
    joined = "\0" + "\0".join(t.lower().replace("\0", " ") for t in texts)
    codes = letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    codes = codes[np.append(True, (codes[1:] != GAP) | (codes[:-1] > GAP))].astype(np.uint64)
    grams, inside = codes.copy(), codes != EDGE
    scored = inside.copy()
    for back in range(1, ORDER):
        earlier = np.append(np.zeros(back, dtype=np.uint64), codes[:-back])
        grams |= np.where(inside, earlier, 0).astype(np.uint64) << np.uint64(16 * back)
        inside &= earlier != EDGE
    return grams[scored], (np.cumsum(codes == EDGE) - 1)[scored]


def slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts with their numbers, in portions of bounded size; longer texts are spread over several."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), SLICE):
            part = text[at:at + SLICE]
            if size + len(part) > SLICE and parts:
                yield owners, parts
                owners, parts, size = [], [], 0
            owners.append(i)
            parts.append(part)
            size += len(part)
    if parts:
        yield owners, parts


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` a sorted array has, and the places of these."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=bool), np.empty(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    known = sorted_keys[at] == keys
    return known, at[known]


def last(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of each run."""
    return grams & np.uint64((1 << 16 * order) - 1)


class LanguageModel:
    """One language: for each order, its runs with their log probabilities and the contexts with the log weight of shorter runs."""

    def __init__(self, runs: pd.DataFrame):
        """``runs`` has ``size, gram, share``: the length of a run, its characters, and its discounted share of its context."""
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for size in range(1, ORDER + 1):
            level = runs[runs["size"] == size]
            grams, share = level["gram"].to_numpy(np.int64).view(np.uint64), level["share"].to_numpy(float)
            order = np.argsort(grams)
            grams, share = grams[order], share[order]
            contexts, place = np.unique(grams >> np.uint64(16), return_inverse=True)
            # Shorter runs get what discounts and runs left out free in a context.
            rest = np.maximum(1 - np.bincount(place, share, minlength=len(contexts)), 1e-9)
            prob = share + rest[place] * np.exp(self.score(last(grams, size - 1)))
            self.levels.append((grams, np.log(prob).astype(np.float32), contexts, np.log(rest).astype(np.float32)))

    def score(self, grams: np.ndarray) -> np.ndarray:
        """The log probability of each run's last character after the others."""
        out, left = np.zeros(len(grams), dtype=np.float32), np.arange(len(grams))
        for size in range(len(self.levels), 0, -1):
            known_grams, logs, contexts, rest = self.levels[size - 1]
            runs = last(grams[left], size)
            known, at = find(known_grams, runs)
            out[left[known]] += logs[at]
            left, runs = left[~known], runs[~known]
            seen, at = find(contexts, runs >> np.uint64(16))
            out[left[seen]] += rest[at]
        out[left] -= np.log(1 << 16)  # any character at all
        return out


class LanguageModels:
    """The models of all languages, each independent of the others."""

    def __init__(self, runs: pd.DataFrame):
        """``runs`` has ``lang, size, gram, share``; see :class:`LanguageModel`."""
        models = {lang: LanguageModel(own) for lang, own in runs.groupby("lang")}
        self.languages = sorted(models)
        self.models = [models[lang] for lang in self.languages]

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Mean cost of a character under each language; not a number for texts without letters."""
        cost, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        letters = np.zeros(len(texts), dtype=bool)
        for owners, parts in slices(texts):
            grams, owner = character_runs(parts)
            owner = np.array(owners)[owner]
            length += np.bincount(owner, minlength=len(texts))
            letters |= np.bincount(owner, last(grams, 1) > GAP, minlength=len(texts)) > 0
            place, different = pd.factorize(grams, sort=True)
            for k, model in enumerate(self.models):
                cost[:, k] -= np.bincount(owner, model.score(different)[place], minlength=len(texts))
        return np.where(letters[:, None], cost / np.maximum(length, 1)[:, None], np.nan)


def count_runs(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over every text of ``docs(text, lang)``; grams are signed 64-bit numbers."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, parts in slices(texts.tolist()):
                    grams, n = np.unique(character_runs(parts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    return (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def run_shares(counts: DataFrame, detail: float = 100.0) -> DataFrame:
    """``lang, size, gram, share`` of the runs that a model keeps, from all ``counts(lang, gram, n)``.

    Shorter runs count the different characters before them.  Discounts and totals
    come from all runs of a language.  Of each length those are kept that make up at
    least ``1 / (detail * sqrt(total))`` of its ``total``: a model grows with its own language's
    texts, by ``detail * sqrt(total)`` runs at most, and does not depend on other languages.
    """
    levels = [counts.select("lang", F.lit(ORDER).alias("size"), "gram", "n")]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1)).alias("gram")
        levels.append(levels[-1].groupBy("lang", shorter).agg(F.count(F.lit(1)).alias("n")).select("lang", F.lit(size).alias("size"), "gram", "n"))
    runs = saved(reduce(DataFrame.union, levels), "language_id").withColumn("context", F.shiftrightunsigned("gram", 16))
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discounts = runs.groupBy("lang", "size").agg(
        F.sum("n").alias("total"), F.greatest(F.lit(0.1), F.least(F.lit(0.9), F.coalesce(F.try_divide(once, once + 2 * twice), F.lit(0.1)))).alias("discount"))
    contexts = runs.groupBy("lang", "size", "context").agg(F.sum("n").alias("in_context"))
    kept = runs.join(discounts, ["lang", "size"]).where(F.col("n") * detail >= F.sqrt("total"))
    return kept.join(contexts, ["lang", "size", "context"]).select("lang", "size", "gram", ((F.col("n") - F.col("discount")) / F.col("in_context")).alias("share"))


def count_languages(docs: DataFrame) -> LanguageModels:
    """Models of the languages of ``docs(text, lang)``, from every text; :func:`run_shares` says what a model keeps."""
    return LanguageModels(run_shares(saved(count_runs(docs), "language_id")).toPandas())


def learn(docs: DataFrame, models: LanguageModels | None = None) -> tuple[LanguageModels, float, float]:
    """Models of the languages of ``docs(doc_id, text, lang)``, with how to read their scores.

    Every text is scored, which gives the sharpness that turns entropies into probabilities and the entropy
    beyond which a text fits no language.  Texts are not counted again if their ``models`` are there
    already, nor scored again if ``docs`` have :func:`text_entropies` under these as ``entropies``.
    """
    models = models or count_languages(docs)
    if not models.languages:
        return models, 1.0, np.inf

    @F.pandas_udf("own double, fits array<double>")
    def calibrate(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for entropies, langs in batches:
            costs, right = np.stack(entropies), langs.map(models.languages.index).to_numpy()
            rows = np.arange(len(right))
            fits = np.stack([np.log(posterior(costs, s)[rows, right] + 1e-6) for s in SHARPNESS], axis=1)
            yield pd.DataFrame({"own": costs[rows, right], "fits": list(fits)})

    known = docs.where(F.col("lang").isin(models.languages)).select(calibrate(text_entropies(docs, models), "lang").alias("c")).select("c.*")
    # Rounded costs keep the exact percentiles' table small, however many texts there are.
    found = known.where(~F.isnan("own")).agg(F.percentile(F.round("own", 4), [0.5, 0.75]).alias("own"), *[F.avg(F.col("fits")[i]) for i in range(len(SHARPNESS))]).first()
    if found["own"] is None:
        return models, 1.0, np.inf
    half, most = found["own"]
    return models, SHARPNESS[int(np.argmax(found[1:]))], half + 6 * (most - half) + 0.1


def posterior(costs: np.ndarray, sharpness: float) -> np.ndarray:
    weights = np.exp(-sharpness * (costs - costs.min(axis=1, keepdims=True)))
    return weights / weights.sum(axis=1, keepdims=True)


def text_entropies(docs: DataFrame, models: LanguageModels) -> Column:
    """The entropies of each ``text`` under all languages, or the column ``entropies`` of ``docs`` that have it."""
    if "entropies" in docs.columns:
        return F.col("entropies")

    @F.pandas_udf("array<double>")
    def entropies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(models.entropies(batch.tolist())), dtype="object")

    return entropies("text")


def identify_language(docs: DataFrame, models: LanguageModels, sharpness: float, limit: float) -> DataFrame:
    """``docs`` with ``language``: its name, a score from 0 to 1, and whether the text fits no known language.

    Null texts and texts without a letter are ``und`` with score 0, and fit none;
    so are all texts if the models know no language.  ``docs`` may have :func:`text_entropies` as ``entropies`` instead of texts.
    """
    if not models.languages:
        return docs.withColumn("language", F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")))

    @F.pandas_udf("name string, score double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            costs = np.stack(batch)
            empty = np.isnan(costs[:, 0])
            costs[empty] = 0
            best = costs.argmin(axis=1)
            yield pd.DataFrame({
                "name": np.where(empty, UNKNOWN, np.array(models.languages, dtype=object)[best]),
                "score": np.where(empty, 0.0, posterior(costs, sharpness).max(axis=1)),
                "rejected": empty | (costs.min(axis=1) > limit)})

    return docs.withColumn("language", identify(text_entropies(docs, models)))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` for every document.

    A quarter of the documents, by a checksum of their ids, teaches nothing.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    models = count_languages(docs.where(~held_out))
    # Scoring costs the most by far, so each text is scored once for both steps.
    scored = saved(docs.select("doc_id", "lang", text_entropies(docs, models).alias("entropies")), "language_id")
    named = identify_language(scored, *learn(scored.where(~held_out), models))
    return named.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
                        "language.score", "language.rejected")
