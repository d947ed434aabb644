import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.token_counts import count_section_tokens, encode, load_encoding, tokens_per_section

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_line_counts_add_up_to_one_encoding_of_the_text(docs):
    # Made up for the test: tokens that cross line ends, empty lines, accents, no final break.
    texts = ["one two\n\n\n  three\n", "", None, "\n", "é ü\nΩ\r\nx", "a" * 2000 + "\n" * 50 + "b", "no break"]
    rows = count_section_tokens(docs(list(enumerate(texts))), PATH).orderBy("doc_id", "section").collect()
    encoding, _ = load_encoding(PATH)
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.tokens for r in own) == len(encoding.encode_ordinary(text or ""))
        assert "".join((text or "")[r.start:r.end] for r in own) == (text or "")
        assert all((text or "")[r.start:r.end].count("\n") <= 1 for r in own)
    assert count_section_tokens(docs([]), PATH).count() == 0


def test_very_long_white_space(docs):
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 1_000_001, "x  \n y" + " " * 500_001 + "z"]
    rows = count_section_tokens(docs(list(enumerate(texts))), PATH)
    counts = {r.doc_id: r for r in rows.groupBy("doc_id").agg(
        F.sum("tokens").alias("tokens"), F.max("end").alias("end")).collect()}
    encoding, _ = load_encoding(PATH)
    assert [counts[i].end for i in range(3)] == [len(t) for t in texts]
    assert counts[2].tokens == len(encoding.encode_ordinary(texts[2]))
    assert encoding.decode(encode(encoding, texts[0]).tolist()) == texts[0]


def test_crossing_tokens_go_where_most_of_them_lies():
    # Tokens 0-2, 2-7, 7-9, 9-13 over sections 0-3, 3-8, 8-10, 10-11, 11-13.
    counts = tokens_per_section(np.array([2, 7, 9, 13]), np.array([3, 8, 10, 11, 13]))
    assert counts.tolist() == [1, 2, 0, 0, 1]
