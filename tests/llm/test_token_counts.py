import os

import pytest
from tokenizers import Tokenizer

from riskloom.llm import token_counts as tc

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILE = os.path.join(FOLDER, "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs the vocabulary files in TOKENIZER_DIR")


@pytest.mark.parametrize("frequent", [0, 3, 100_000])
def test_counts_are_those_of_the_library(spark, sf001, frequent):
    odd = ["", None, " \n ", "It's <|endoftext|> and a<|startoftext|>b", "ÀÉ x y é ́z", "İstanbul ΣΑΣ",
           "a\x1cb\x85c", "12345 !!! 'll", "word " * 30_000, "日本語のテキスト 😀😀"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(odd)] + [(3, odd[3], 7), (None, "x y", 7)],
                                 "doc_id long, text string, n_tokens int")
    docs = docs.unionByName(spark.read.parquet(f"{sf001}/documents.parquet").selectExpr(
        "doc_id + 1000 doc_id", "text", "1 n_tokens"))
    library = Tokenizer.from_file(FILE)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    expected = [(r.doc_id, len((r.text or "").encode()), count(r.text)) for r in docs.collect()]
    assert sorted(map(tuple, tc.token_counts(docs, FILE, frequent).collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert tc.token_counts(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_refuses_tokens_that_hold_white_space(spark):
    with pytest.raises(ValueError):
        tc.token_counts(spark.createDataFrame([], "doc_id long, text string"), os.path.join(FOLDER, "byte_bpe_50k.json"))
