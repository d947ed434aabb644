"""Pack documents into training sequences without mixing documents.

Every document is tokenized, closed with an end mark and cut into pieces whose lengths are
powers of two: as many pieces of the full sequence length as fit, then the binary digits of the
rest. Each piece is a sequence of its own, so no sequence crosses a document and none of them
needs padding. Pieces of equal length lie together in every task's output, so that training reads
batches of one length as they come, or one length alone by the ``length`` column.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import table

MAX_TOKENS = 2048
END_ID = 1
#: Runs of text whose ids a Python worker remembers, about 150 bytes each.
REMEMBERED = 2_000_000
WORD_OR_SIGNS = re.compile(rb"[a-z]+|[0-9]|[^a-z0-9]+")


class RunIds(dict):
    """Ids of text runs under a tokenizer that drops white space before it splits.

    Such a tokenizer treats every run between ASCII white space alone, so the ids of a text are
    those of its runs one after the other. Looking up a new run encodes and remembers it. Upper
    case A-Z may be folded first because the tokenizer folds case itself. Ids are little-endian
    unsigned 32-bit numbers.
    """

    def __init__(self, tokenizer_path: str):
        # One task runs on each core already; more threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.marks = [token.content.encode().lower()
                      for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Folding case can make a mark out of plain text, so runs never give marks.
        self.run_tokenizer = Tokenizer.from_file(tokenizer_path)
        self.run_tokenizer.encode_special_tokens = True

    def __missing__(self, run: bytes) -> bytes:
        # The tokenizer separates words, digits and signs, and these repeat more often than runs.
        parts = WORD_OR_SIGNS.findall(run) if run.isascii() and b"'" not in run else [run]
        if len(parts) > 1:
            ids = b"".join(map(self.__getitem__, parts))
        else:
            ids = _encode(self.run_tokenizer, run.decode())
        self[run] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; NULL counts as empty.

        Texts that may hold a mark of the tokenizer, such as its end of text, are encoded whole.
        """
        if len(self) > REMEMBERED:
            self.clear()
        folded = (text or "").encode().lower()
        if any(mark in folded for mark in self.marks):
            return _encode(self.tokenizer, text)
        return b"".join(map(self.__getitem__, folded.split()))


def _encode(tokenizer, text: str) -> bytes:
    coded = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(coded[0].ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def run_ids(tokenizer_path: str) -> RunIds:
    """One memory for all tasks of a Python worker."""
    return RunIds(tokenizer_path)


def binary_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two that sum to ``tokens``, longest first, none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in range(longest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                   text_column: str = "text", longest: int = MAX_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Cut every document into pieces of power-of-two length, one sequence each.

    ``longest`` is a power of two. Returns the id column, ``start`` (ids of the document before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end
    mark), ``sequence_id`` and ``offset`` (always 0). An empty or NULL text gives one piece that
    holds the end mark; repeated rows are packed once each; an empty table gives no rows; other
    columns are not read. Documents are cut where they lie, and each task sorts its own pieces by
    length, longest first: every length is spread over all tasks, and nothing is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    id_type = documents.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_ids(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rows, starts, lengths, pieces, totals = [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    ids = encoder.encode(text.as_py()) + end
                    start = 0
                    for length in binary_lengths(len(ids) // 4, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        pieces.append(ids[4 * start:4 * (start + length)])
                        totals.append(len(ids) // 4)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()),
                     pa.array(totals, pa.int64())],
                    names=["id", "start", "length", "ids", "doc_tokens"])

    pieces = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(cut, f"id {id_type}, start long, length long, ids binary, doc_tokens long") \
        .sortWithinPartitions(F.desc("length"))
    return pieces.select(F.col("id").alias(id_column), "start", "length", "ids", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in pieces of at most 2048 tokens, with a checksum of each piece's ids."""
    return piece_checksums(pack_documents(
        table(spark, data_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
