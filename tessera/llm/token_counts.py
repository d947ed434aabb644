"""Count tokens per section of a document from one encoding of the whole text.

Sections are lines or other spans that cover the text. Encoding each section alone would split
tokens differently from training, so the whole document is encoded once, tokens are mapped to
their place in the text, and each token is counted in the section that holds most of it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import table

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Longest run of white space that the tokenizer is given at once; it fails at a million.
LONGEST_SPACE = 500_000
LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONGEST_SPACE + 2},}}")


def load_encoding(ranks_path: str):
    """A byte-level tokenizer from a file of base64 tokens and ranks, and its tokens' lengths."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={}), lengths


def encode(encoding, text: str) -> np.ndarray:
    """The ids of a text; white space beyond ``LONGEST_SPACE`` characters is encoded in parts."""
    cuts = [0]
    if len(text) > LONGEST_SPACE:
        # Two characters stay behind each cut, as the last one can belong to the next word.
        for run in LONG_SPACE.finditer(text):
            cuts += range(run.start() + LONGEST_SPACE, run.end() - 1, LONGEST_SPACE)
    return np.concatenate([encoding.encode_to_numpy(text[start:end], disallowed_special=())
                           for start, end in zip(cuts, cuts[1:] + [len(text)])])


def tokens_per_section(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """How many tokens fall to each section, given where tokens and sections end.

    Both cover the text from 0 without gaps. A token that crosses a border counts in the section
    that holds most of its bytes, the earlier one if several hold as many.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    for token in np.flatnonzero(first != last):
        spans = np.arange(first[token], last[token] + 1)
        begins = np.concatenate([[starts[token]], section_ends[spans[:-1]]])
        ends = np.minimum(section_ends[spans], token_ends[token])
        owner[token] = spans[np.argmax(ends - begins)]
    return np.bincount(owner, minlength=len(section_ends))


def count_section_tokens(documents: DataFrame, ranks_path: str, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Tokens of every line of every document, under one encoding of the whole text.

    A line includes its line break. Returns the id column, ``section`` (from 0), ``start`` and
    ``end`` (characters, end exclusive) and ``tokens``; the counts of a document add up to its
    token count. Runs of white space above half a million characters are encoded in parts. A NULL or empty text has one empty section without tokens. Repeated rows are
    counted once each; an empty table gives no rows; other columns are not read.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = load_encoding(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, numbers, starts, ends, tokens = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    lines = [line + "\n" for line in (text or "").split("\n")]
                    lines[-1] = lines[-1][:-1]
                    if len(lines) > 1 and not lines[-1]:
                        lines.pop()
                    chars = np.cumsum([len(line) for line in lines])
                    bounds = np.cumsum([len(line.encode()) for line in lines])
                    ids = encode(encoding, text or "")
                    rows.append(np.full(len(lines), row))
                    numbers.append(np.arange(len(lines)))
                    starts.append(np.concatenate([[0], chars[:-1]]))
                    ends.append(chars)
                    tokens.append(tokens_per_section(np.cumsum(lengths[ids]), bounds)
                                  if len(ids) else np.zeros(len(lines), np.int64))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(np.concatenate(rows)))]
                        + [pa.array(np.concatenate(x).astype(np.int64))
                           for x in (numbers, starts, ends, tokens)],
                        names=["id", "section", "start", "end", "tokens"])

    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(count, f"id {id_type}, section long, start long, end long, tokens long") \
        .withColumnRenamed("id", id_column)


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of all documents."""
    return count_section_tokens(
        table(spark, data_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
