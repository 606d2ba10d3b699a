import os

import pytest

#: Texts that operators must survive, made up for the tests.
ODD_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "one",
    "one",
    "two words",
    "Zeile eins\n\nZeile zwei\r\nZeile drei",
    "漢字 かな 😀 ﬁ ▁ \x00 end.",
    "a" * 3000,
    "the same words come again " * 400,
    "<s> and <|endoftext|> and </s>",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None, None, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string")


@pytest.fixture(scope="session")
def small_docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
