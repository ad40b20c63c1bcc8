"""Exact token counts of whole texts under a SentencePiece BPE vocabulary.

A text is encoded in parts that are provably independent of each other.  When
no piece of the vocabulary holds a space after another character, no merge can
cross the place where a space follows a non-space, so the words between such
places are encoded alone and their counts are remembered.

Huge texts, and words too long to encode at once, go through overlapping
windows with character offsets.  Two neighbouring windows are spliced at a
piece that both of them produced at the same place.  That is exact: a sequence
of pieces is the encoding of a text if and only if each neighbouring pair is the
encoding of the two together, and every pair on either side of the shared piece
comes from an encoding that the library itself made.  Where the two windows
share no piece, their overlap is doubled until they do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table

SPACE = "▁"  # how the vocabulary writes a space
_WORDS = re.compile(" *[^ ]+| +$")


class PieceCounter(dict):
    """Counts pieces of texts; as a dictionary it holds the counts of words met so far."""

    def __init__(self, model: bytes, window: int = 50_000, overlap: int = 256, remembered: int = 800_000):
        import sentencepiece

        super().__init__()
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.window, self.overlap, self.remembered = window, overlap, remembered
        ids = range(self.encoder.get_piece_size())
        self.bytes = {i for i in ids if self.encoder.is_byte(i)}
        self.splits_at_spaces = (
            not any(re.search(f"[^{SPACE}]{SPACE}", self.encoder.id_to_piece(i)) for i in ids)
            and self.encoder.normalize(" a  b ") == f"{SPACE * 2}a{SPACE * 2}b{SPACE}")

    def learn(self, words: Iterable[str]) -> None:
        """Encodes each of ``words`` alone and remembers its count."""
        if len(self) > self.remembered:
            self.clear()
        new = set(words)
        short = [w for w in new if len(w) <= self.window]
        self.update(zip(short, map(len, self.encoder.encode(short, num_threads=1))))
        self.update((w, self.spliced(w)) for w in new if len(w) > self.window)

    def look_up(self, text: str | None) -> tuple[int, list[str]]:
        """The count of a text without its new words, and these words, as often as they occur."""
        if not text:
            return 0, []
        text = text.replace(SPACE, " ")
        if len(text) > self.window:
            return self.spliced(text), []
        if not self.splits_at_spaces:
            return len(self.encoder.encode(text)), []
        words, lone = text.split(" "), 0
        if "" in words:
            # The encoder itself puts one space before what it gets, so each word
            # after the first gives up one of its own.
            first, *rest = _WORDS.findall(text)
            lone = rest.count(" ")
            words = [first, *(w[1:] for w in rest if w != " ")]
        found = list(map(self.get, words))
        new = [w for w, n in zip(words, found) if n is None] if None in found else []
        return lone + sum(filter(None, found)), new

    def counts(self, texts: Iterable[str | None], together: int = 10_000) -> list[int]:
        """The count of each text.  About ``together`` new words are encoded in one call, as calls for a few words cost more."""
        totals, waiting, size = [], [], 0

        def finish() -> None:
            self.learn(w for _, words in waiting for w in words)
            for i, words in waiting:
                totals[i] += sum(map(self.__getitem__, words))
            waiting.clear()

        for i, text in enumerate(texts):
            known, new = self.look_up(text)
            totals.append(known)
            if new:
                waiting.append((i, new))
                size += len(new)
            if size >= together:
                finish()
                size = 0
        finish()
        return totals

    def count(self, text: str | None) -> int:
        return self.counts([text])[0]

    def pieces(self, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
        """(first character, end, piece id) of each piece of text[start:end]."""
        found = self.encoder.encode(text[start:end], return_type="offset_mapping")
        return [(start + a, start + b, i) for (a, b), i in zip(found["offsets"], found["ids"])]

    def spliced(self, text: str) -> int:
        """The count of pieces of a text of any length, from overlapping windows."""
        end, total = min(self.window, len(text)), 0
        left = self.pieces(text, 0, end)
        while end < len(text):
            overlap, stop = self.overlap, min(end + self.window, len(text))
            # The first piece of a window also holds the space put before it.
            known = {p: i for i, p in enumerate(left) if i and p[0] < p[1] and p[2] not in self.bytes}
            while True:
                begin = max(0, end - overlap)
                right = self.pieces(text, begin, stop)
                if begin == 0:  # the window now holds all the text so far
                    left, total = right, 0
                    break
                joint = next((j for j, p in enumerate(right) if j and p in known), None)
                if joint is not None:
                    total += known[right[joint]]
                    left = right[joint:]
                    break
                overlap *= 2
            end = stop
        return total + len(left)


@lru_cache(maxsize=1)
def remembered_counts(model: bytes, window: int) -> PieceCounter:
    """The words met by all tasks of one Python worker so far."""
    return PieceCounter(model, window)


def read_model(path: str | None, name: str) -> bytes:
    """A vocabulary file's bytes, from ``path`` or from ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", window: int = 50_000) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of pieces of each whole text; 0 for null or empty texts.

    The model travels with the job, so executors need no vocabulary file.  An
    existing column ``n_tokens`` is replaced.
    """

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = remembered_counts(model, window)
        for batch in batches:
            yield pd.Series(counter.counts(batch), dtype="int64")

    return docs.withColumn("n_tokens", counts(F.col(text)))


def document_token_counts(spark: SparkSession, base: str, model_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    counted = count_tokens(docs, read_model(model_path, "piece_bpe_32k.model"))
    return counted.select("doc_id",
                          F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
