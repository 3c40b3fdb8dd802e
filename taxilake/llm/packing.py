"""Packing tokenised documents into sequences of one length, with hardly any room left over."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilake.llm.storage import Workspace
from taxilake.llm.text import slices
from taxilake.sources.tables import read

CAPACITY = 4096
#: This token ends every document.
END = 1
#: Pieces that one task packs; each group of them leaves about one sequence unfilled.
GROUP_ROWS = 1 << 17
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 40
MARKS = tuple(".,;:!?")
#: Bytes of text that are tokenised together.
SLICE_BYTES = 1 << 22

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids of words between ASCII white space, remembered.

    The tokenizer drops white space and lets no token span it, so the ids of a
    text are those of its words. For the same reason a mark after an ASCII letter
    or digit stands by itself. Case makes no difference, except in special tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """A word as it is remembered, and the mark at its end."""
        if word.isascii() and "<" not in word:
            word = word.lower()
        before = word[-2:-1]
        return (word[:-1], word[-1]) if word[-1:] in MARKS and before.isascii() and before.isalnum() else (word, "")

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        parts = [self.parts(word) for word in coded.dictionary.to_pylist()]
        if len(self) > CACHED_WORDS:
            self.clear()
        new = [part for part in {part for both in parts for part in both} if part not in self]
        for start in range(0, len(new), 1000):
            some = new[start:start + 1000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.update(zip(some, (np.array(encoded.ids, np.uint32).tobytes() for encoded in found)))
        ids = [self[word] + self[mark] for word, mark in parts]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self[word]
        sizes, codes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4, coded.indices.to_numpy()
        begins, each = np.cumsum(sizes) - sizes, sizes[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        at = np.repeat(begins[codes] - ends[:-1], each) + np.arange(ends[-1])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        return np.frombuffer(b"".join(ids), np.uint32)[at], np.diff(ends[bounds])


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The tokenizer of a worker process; its tasks share what it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(Tokenizer.from_str(vocabulary))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents (doc_id, text) and cut those longer than ``capacity``: a row of PIECES for each piece.

    ``vocabulary`` is the path of a tokenizer file on the driver. END follows the
    ids of each document; a null or empty text has nothing else.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        words = word_tokens(shared.value)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            for first, _, ends in slices(texts, SLICE_BYTES):
                ids, counts = words.of_texts(texts.slice(first, len(ends) - 1))
                at, rows = 0, []
                for doc, count in zip(batch["doc_id"].slice(first, len(counts)).to_pylist(), counts.tolist()):
                    whole = np.append(ids[at:at + count], np.uint32(END)).astype("<u4")
                    at += count
                    rows += [(doc, number, start, len(part), zlib.crc32(part)) for number, start in
                             enumerate(range(0, len(whole), capacity)) for part in [whole[start:start + capacity]]]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def fill(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, given longest first: the first piece of each one's sequence, and its offset there.

    Of the open sequences with room, a piece goes to one filled so far that the
    sum, over all gaps, of the squared number of open sequences with that gap
    becomes smallest: that keeps a gap of every size at hand. Ties go to the
    emptiest. A sequence is opened only if no other has room.
    """
    filled, open_ = np.zeros(capacity + 1, np.int64), defaultdict(list)
    sequence, offset = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    for row, length in enumerate(lengths.tolist()):
        # Moving one from level h to h + length changes the sum by 2 * (1 + filled[h + length] - filled[h]).
        before, after = filled[1:capacity - length + 1], filled[1 + length:]
        level = int(np.where(before > 0, before - after, -len(lengths) - 1).argmax()) + 1 if len(before) else 0
        if level and filled[level]:
            sequence[row], offset[row] = open_[level].pop(), level
            filled[level] -= 1
        else:
            level = 0
        if level + length < capacity:
            filled[level + length] += 1
            open_[level + length].append(sequence[row])
    return sequence, offset


def packed(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``capacity`` tokens: a row for each piece.

    Columns as in PIECES, then sequence_id (distinct numbers) and offset (the
    piece's place there, without gaps). Every row is a document of its own, also
    if it shares its doc_id or has none. Pieces are dealt at random into groups
    of about GROUP_ROWS, and each group is packed by itself.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.numbered(token_pieces(docs, vocabulary, capacity))
    groups = pieces.count() // GROUP_ROWS + 1

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row_key__", "ascending")])
        sequence, offset = fill(table["length"].to_numpy(), capacity)
        return table.drop_columns(["grp"]).append_column("sequence_id", table["row_key__"].take(pa.array(sequence))).append_column(
            "offset", pa.array(offset))
    dealt = pieces.withColumn("grp", F.pmod(F.xxhash64("row_key__"), F.lit(groups)))
    placed = dealt.groupBy("grp").applyInArrow(place, PIECES + ", row_key__ long, sequence_id long, offset long")
    return work.finish(placed.drop("row_key__"), "packing")


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of 4096 tokens; the vocabulary defaults to a file in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(read(spark, root, "documents"), path)
