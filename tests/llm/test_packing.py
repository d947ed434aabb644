import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.packing import binary_lengths, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: case, accents, punctuation, odd spaces, control and joining characters.
TEXTS = ["", None, "The cat's  Hat,\n\tsat... on-it!", "Ünï cödé　ß ΣΑΣ İx Áb 12a3",
         "a\x1cb c\x85d   è", "<|endoftext|> x", "<|EndOfText|>", "no<|startoftext|>W  <|endoftext|>", "word " * 5000, "x" * 3000, "  lead and trail  "]


def test_pieces_put_together_are_the_whole_encoding(docs):
    tokenizer = Tokenizer.from_file(PATH)
    rows = pack_documents(docs([(i, t) for i, t in enumerate(TEXTS)]).withColumnRenamed(
        "lang", "length"), PATH).orderBy("doc_id", "start").collect()
    for i, text in enumerate(TEXTS):
        ids, pieces = [], [r for r in rows if r.doc_id == i]
        for piece in pieces:
            assert piece.start == len(ids) and piece.offset == 0
            assert piece.length <= 2048 and piece.length & (piece.length - 1) == 0
            ids += np.frombuffer(piece.ids, "<u4").tolist()
            assert piece.start + piece.length == len(ids)
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_pieces_of_equal_length_lie_together(docs):
    packed = pack_documents(docs([(i, "word " * (37 * i % 5000)) for i in range(300)]).repartition(3), PATH)
    rows = packed.withColumn("task", F.spark_partition_id()).orderBy("sequence_id").collect()
    for task in {r.task for r in rows}:
        lengths = [r.length for r in rows if r.task == task]
        assert lengths == sorted(lengths, reverse=True) and lengths[0] == 2048


def test_repeated_rows_and_empty_table(docs):
    assert pack_documents(docs([(1, "a b"), (1, "a b")]), PATH).count() == 4
    assert pack_documents(docs([]), PATH).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs([]), PATH, longest=100)


def test_binary_lengths():
    assert binary_lengths(2048 * 2 + 11) == [2048, 2048, 8, 2, 1]
    assert binary_lengths(1) == [1]
