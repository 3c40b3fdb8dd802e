"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.sources.tables import read

SPACE = "▁"
#: An unknown character costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS, CACHED_LENGTH = 300_000, 40


def load_vocabulary(path: str) -> tuple[list[tuple[str, float]], bool]:
    """The text pieces of a sentencepiece model with their scores, and whether it falls back to bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, by_bytes = [], False
    for number in range(model.get_piece_size()):
        by_bytes |= model.is_byte(number)
        if not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number) or model.is_byte(number)):
            pieces.append((model.id_to_piece(number), model.get_score(number)))
    return pieces, by_bytes


class TokenCounter(dict):
    """Counts of words that were seen before; a missing word is counted when asked for.

    The best segmentation has the highest sum of scores. Of equal sums the one
    whose last piece starts first wins, at every place. A character that is no
    piece is unknown: one token for each of its bytes, or one for a run of them
    if the vocabulary has no bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]], by_bytes: bool):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown, self.by_bytes = min(score for _, score in pieces) - UNKNOWN_PENALTY, by_bytes

    def __missing__(self, word: str) -> int:
        count = self._count(SPACE + word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _count(self, text: str) -> int:
        size = len(text)
        scores, counts, open_ = [None] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        scores[0], at, single = 0.0, 1, False

        def close(end):
            # Without a piece for the character itself, it may also be unknown.
            score = scores[end - 1] + self.unknown
            if scores[end] is None or score > scores[end]:
                added = len(text[end - 1].encode("utf-8", "replace")) if self.by_bytes else int(not open_[end - 1])
                scores[end], counts[end], open_[end] = score, counts[end - 1] + added, True

        for last, (length, weight) in self.automaton.iter(text):
            end = last + 1
            while at < end:
                if not single:
                    close(at)
                at, single = at + 1, False
            score = scores[end - length] + weight
            if scores[end] is None or score > scores[end]:
                scores[end], counts[end], open_[end] = score, counts[end - length] + 1, False
            single |= length == 1
        while at <= size:
            if not single:
                close(at)
            at, single = at + 1, False
        return counts[size]

    def count(self, text: str) -> int:
        """Tokens of a text: each space starts a piece, and so does the text."""
        if not text:
            return 0
        return sum(map(self.__getitem__, text.removeprefix(" ").split(" ")))


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add the column ``n_tokens`` to documents with ``text``.

    ``vocabulary`` is the path of a sentencepiece model on the driver; its pieces
    and scores are taken as a unigram vocabulary. A null or empty text has no
    tokens. A column that is called ``n_tokens`` already is replaced.
    """
    names = [c for c in docs.columns if c.lower() != "n_tokens"]
    docs, text = docs.select(names), [c.lower() for c in names].index("text")
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary))

    def run(batches):
        counter = TokenCounter(*shared.value)
        for batch in batches:
            counts = [counter.count(value.as_py()) for value in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*names, "n_tokens"])
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())]))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each of ``documents``; the vocabulary defaults to the model in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read(spark, root, "documents").select("doc_id", "text"), path).select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "n_tokens")
