"""Encoding, decoding and counting against the tokenizers library, on texts made up for the tests."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.bpe_codec import decode, encode, round_trip
from pricelens.llm.queries import VOCABULARY, encoded_documents, vocabulary_file
from pricelens.llm.token_counts import count_tokens

SIGNS = "abcdefghijklmnopqrstuvwxyzABC ÉßİΣσς12'́\x1c\x85　ñ漢字คำ😀<|>&\n\t.,!aaeeiitthn"
TEXTS = [None, "", " \n", "ab" * 3000, "!" * 2000, "x<|endoftext|>Y <|startoftext|>'s <|endoftext", "don't they'll I'VE"]


@pytest.fixture(scope="module")
def encoded(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 80))) for _ in range(1500)]
    file = vocabulary_file()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = rows.select("doc_id", "text", encode(F.col("text"), file).alias("ids"), count_tokens(F.col("text"), file).alias("n"))
    return rows.withColumns({"decoded": decode(F.col("ids"), file), "both": round_trip(F.col("text"), file)}).collect()


def test_tokens_are_the_library_s(encoded):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for row in encoded:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == row.both.ids == want and row.n == len(want) and row.both.decoded == row.decoded
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "text string")
    ids = encode(F.col("text"), vocabulary_file())
    assert rows.select(ids, count_tokens(F.col("text"), vocabulary_file())).collect() == []
    assert rows.select(decode(ids, vocabulary_file())).collect() == []


def test_texts_are_encoded_once(spark, tiny):
    plan = encoded_documents(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"both\(text#\d+\)#\d+", plan))) == 1
