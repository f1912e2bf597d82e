import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricekpi.llm.bpe import PairIndexCodec, decode_ids, encode_texts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [
    "",
    " ",
    "  \n",
    "a  b",
    "a\n  b",
    "I'll we're 'sx  's",
    "<|endoftext|>",
    "x  <|endoftext|>  y",
    "a" * 5000,
    "日本語 テキスト",
    "🙂🙂 🙂",
    "\x00\x01\x1c\x85",
    "12.5% of 1234567",
    "꟎ b",
]


@pytest.fixture(scope="module")
def codec():
    with open(PATH, encoding="utf-8") as file:
        return PairIndexCodec(file.read())


def test_ids_equal_those_of_the_tokenizers_library(codec):
    library, draw = Tokenizer.from_file(PATH), random.Random(5)
    texts = ODD + ["".join(draw.choices("ab'stre \n\t 1-é.,漢　\xa0", k=draw.randint(1, 60))) for _ in range(2000)]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_tables_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, "one two", 7), (1, "one two", 8), (None, None, 9), (2, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(decode_ids(encode_texts(docs, PATH), PATH).collect(), key=str)
    assert [(r.doc_id, r.n_tokens, r.decoded_text) for r in found] == [(1, 2, "one two"), (1, 2, "one two"), (2, 0, ""), (None, 0, "")]
    assert encode_texts(docs.limit(0), PATH).count() == 0


def test_decoding_bytes_that_are_no_text(codec):
    ids = codec.encode(["é"])[0]
    first_byte = codec.encode_pieces(["é".encode()[:1]])[0]
    assert codec.decode(ids) == "é" and codec.decode(first_byte) == "�"
    assert hashlib.sha256(codec.decode(b"").encode()).hexdigest() == hashlib.sha256(b"").hexdigest()
