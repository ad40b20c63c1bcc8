"""Packing documents into training sequences with a grouping genetic algorithm.

A chromosome is a whole packing: which sequence each piece lies in.  Crossover
works on sequences rather than on pieces: the best filled sequences of one
parent are injected into the other, the sequences there that hold any of the
same pieces are dissolved, and the pieces this displaces are put back by best
fit.  The pieces are dealt into blocks of bounded size.  Each block evolves on
several islands, which are separate tasks, and after each epoch the best
packings of an island move to the next one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, saved
from orderlake.llm.token_counts import read_model
from orderlake.llm.word_ids import remembered_ids

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
ELITE = "block long, island int, place int, bins array<int>"


def cut_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of at most ``capacity`` tokens that ``docs(doc_id, text)`` give.

    A document's ids end with ``end_id``, so a null or empty text gives one piece
    of one token.  Only documents longer than ``capacity`` are cut.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = remembered_ids(definition)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text) + end
                for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, i, at // 4, len(part) // 4, zlib.crc32(part)))
            found = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE)


def fitness(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then the sum of squared fills, which favours full sequences."""
    fill = np.bincount(bins, weights=sizes)
    return -int((fill > 0).sum()), float(((fill / capacity) ** 2).sum())


def best_fit(sizes: np.ndarray, order: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Puts the pieces of ``order`` into ``bins`` (-1: not placed), each where the least room stays."""
    used = int(bins.max(initial=-1)) + 1
    fill = np.bincount(bins[bins >= 0], weights=sizes[bins >= 0], minlength=used).astype(int).tolist()
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has r tokens of room
    for b, f in enumerate(fill):
        by_room[capacity - f].append(b)
        rooms |= 1 << capacity - f
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        above = rooms >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = capacity, used
            used += 1
        bins[i] = b
        by_room[room - size].append(b)
        rooms |= 1 << room - size
    return bins


def crossover(sizes: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """Best filled sequences of ``father`` replace those of ``mother`` that share pieces with them."""
    fill = np.bincount(father, weights=sizes)
    picked = np.argsort(-fill, kind="stable")[:max(1, len(fill) // 2)]
    picked = picked[rng.random(len(picked)) < 0.5]
    injected = np.isin(father, picked)
    child = mother.copy()
    displaced = np.isin(mother, np.unique(mother[injected]))
    child[displaced] = -1
    child[injected] = father[injected] + mother.max() + 1
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    out = np.flatnonzero(~kept)
    return best_fit(sizes, out[np.argsort(-sizes[out], kind="stable")], child, capacity)


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int,
           population: int = 6, generations: int = 12) -> list[np.ndarray]:
    """The two best packings after some generations; stops when no packing can be better."""
    rng = np.random.default_rng(seed)
    bound = math.ceil(sizes.sum() / capacity)
    pool = list(elites)
    while len(pool) < population:
        noise = rng.normal(0, 0.02 * capacity * len(pool), len(sizes))  # the first is plain best fit, longest first
        pool.append(best_fit(sizes, np.argsort(-(sizes + noise), kind="stable"), np.full(len(sizes), -1), capacity))
        if -fitness(sizes, pool[-1], capacity)[0] == bound:
            return pool[-1:]
    rank = lambda bins: fitness(sizes, bins, capacity)
    for _ in range(generations):
        pool.sort(key=rank, reverse=True)
        if -rank(pool[0])[0] == bound:
            break
        a, b = rng.choice(population // 2 + 1, 2, replace=False)
        pool[-2:] = [crossover(sizes, pool[a], pool[b], capacity, rng), crossover(sizes, pool[b], pool[a], capacity, rng)]
    return sorted(pool, key=rank, reverse=True)[:2]


def pack(pieces: DataFrame, capacity: int = 2048, block_size: int = 4000, islands: int = 3,
         epochs: int = 2) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` as found.

    ``pieces`` needs the columns of ``cut_documents``.  A block holds about
    ``block_size`` pieces whatever the size of the table, and wastes less than
    one sequence.  Equal rows are told apart by their place in the sorted block.
    """
    order = ["length", "doc_id", "piece", "start", "ids_crc32"]
    blocks = max(1, math.ceil(pieces.count() / block_size))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    spread = dealt.select("block", "length", F.explode(F.array(*map(F.lit, range(islands)))).alias("island"))

    def epoch(number: int):
        def run(key, own: pd.DataFrame, elites: pd.DataFrame) -> pd.DataFrame:
            if own.empty:
                return pd.DataFrame(columns=["block", "island", "place", "bins"])
            sizes = np.sort(own["length"].to_numpy())
            seed = [int(key[0]), int(key[1]), number]
            best = evolve(sizes, [np.array(b) for b in elites["bins"]], capacity, seed)
            return pd.DataFrame({"block": key[0], "island": key[1], "place": range(len(best)), "bins": [b.tolist() for b in best]})
        return run

    elites = pieces.sparkSession.createDataFrame([], ELITE)
    for number in range(epochs):
        moved = elites.withColumn("island", ((F.col("island") + 1) % islands).cast("int"))
        elites = saved(spread.groupBy("block", "island").cogroup(moved.groupBy("block", "island"))
                       .applyInPandas(epoch(number), ELITE), "packing")

    def place(key, own: pd.DataFrame, elites: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(order, kind="stable", ignore_index=True)
        sizes = own["length"].to_numpy()
        best = max((np.array(b) for b in elites["bins"]), key=lambda b: fitness(sizes, b, capacity))
        own["sequence_id"] = best.astype("int64") * blocks + int(key[0])
        own["offset"] = own.groupby("sequence_id")["length"].cumsum() - own["length"]
        return own.drop(columns="block")

    return (dealt.groupBy("block").cogroup(elites.groupBy("block"))
            .applyInPandas(place, f"{PIECE}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048) -> DataFrame:
    """Every document of ``docs(doc_id, text)``, cut and packed."""
    return pack(saved(cut_documents(docs, definition, capacity), "packing"), capacity)


def packed_documents(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens: one row per piece."""
    definition = read_model(model_path, "word_bpe_49k.json").decode()
    return pack_documents(read_table(spark, base, "documents"), definition)
