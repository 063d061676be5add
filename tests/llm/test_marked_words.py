"""SentencePiece ids and decoded texts, against the library."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from logweave.llm.marked_words import MarkedWords, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts(count):
    random.seed(4)
    parts = ["a", "b", "the", "ing", "word", " ", "  ", "   ", "▁", "\n", "\t", "é", "é", "字", "😀", "\x00",
             "​", "　", "ﬁ", "�", "<s>", "</s>", "<unk>", "<0x0A>", "’"]
    return ["".join(random.choices(parts, k=random.randint(0, 15))) for _ in range(count)]


def test_words_give_the_ids_of_the_library(model):
    texts = random_texts(20_000)
    got = [np.frombuffer(ids, np.int32).tolist() for ids in MarkedWords(model).encode(texts)]
    assert got == SentencePieceProcessor(model_file=model).encode(texts)


def test_a_full_table_starts_anew(model, monkeypatch):
    monkeypatch.setattr("logweave.llm.marked_words.MOST_BYTES", 5000)
    words, library = MarkedWords(model), SentencePieceProcessor(model_file=model)
    texts = random_texts(400)
    for i in range(0, 400, 20):
        assert [np.frombuffer(ids, np.int32).tolist() for ids in words.encode(texts[i:i + 20])] == library.encode(texts[i:i + 20])


def test_documents_come_back_from_their_ids(documents, model, monkeypatch):
    monkeypatch.setattr("logweave.llm.marked_words.TOGETHER", 1000)
    library = SentencePieceProcessor(model_file=model)
    rows = decode_pieces(encode_pieces(documents, model), model).collect()
    texts = [(d.doc_id, d.text or "") for d in documents.collect()]
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in rows) == Counter(
        (i, tuple(library.encode(t)), library.decode(library.encode(t))) for i, t in texts)
    assert decode_pieces(encode_pieces(documents.limit(0), model), model).count() == 0
