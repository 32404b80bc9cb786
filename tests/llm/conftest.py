import os

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, id string, score int, kept string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of invented documents, with columns whose names the operators use themselves."""

    def make(texts, lang="en"):
        rows = [(k, t, lang, "a", "x", 1, "y") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture(scope="session")
def sample_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


@pytest.fixture(scope="session")
def byte_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Invented texts: null, empty, white space of several kinds, special tokens spelled out, other scripts, one long text.
ODD_TEXTS = [
    None, "", " ", "  ", "a", "a", "a  b", " a\n b \t c", "\n\nx  \n y ", "a\x1cb \x1c !\x1c !", "x　y\xa0 z\x85a",
    "<|endoftext|> hi <|startoftext|>x", "a <|unused|> b", "it's WE'LL 'S '", "ΣΑΣ İstanbul é \xdf",
    "\U0001f600\U0001f600 東京 123 4,5  ", "ha " * 30_000, "x" * 2_000,
]
