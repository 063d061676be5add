import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Small invented documents with odd rows and a column whose names clash with results."""
    texts = ["It's a plain sentence, isn't it?", "", None, "  \n\n tabs\tand   spaces  ", "Ünïcödé 漢字 😀 text",
             "same text twice", "same text twice", "word " * 30_000, "a" * 5_000, "<|endoftext|> inside <|endoftext|>",
             "1234567890 !!!??? 'll 've 're", *(f"document number {i} " * (i % 400) for i in range(300))]
    rows = [(i, t, i, i) for i, t in enumerate(texts)] + [(None, "no id", 0, 0), (5, "an id again, with a text of another length", 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, start long").repartition(3, "text")
