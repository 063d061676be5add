"""SentencePiece ids of whole texts, and texts back from ids.

SentencePiece writes a space as a marker, and no piece of a usual model goes on past
the end of a word: its markers all come first. A text is then cut before each run
of markers, and what comes of a marked word doesn't depend on its neighbours. Each
distinct marked word is segmented once, and a text's ids are those of its words in
turn.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logweave.llm.arrow import groups_of, id_types, texts_of
from logweave.llm.token_counts import tokenizer_path
from logweave.session import read_table

MARKER = "▁"
SPACED = re.compile(" ( *[^ ]*)")
MOST_BYTES = 150_000_000  # of a table of words
ENTRY_BYTES = 100  # of an entry besides its word and ids
TOGETHER = 1 << 20  # ids decoded at once


class MarkedWords:
    """Ids of texts as the library gives them, from a table of the words met so far.

    Words stand there without their first marker, which every word has.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        apart = self.model.encode("  a ", out_type=str)
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or "".join(apart) != f"{MARKER * 3}a{MARKER}":
            raise ValueError(f"{path} has pieces across words, or changes white space")
        self._clear()

    def _clear(self) -> None:
        # The library puts a marker before each text, but for an empty one.
        self.table = {"": array("i", [self.model.piece_to_id(MARKER)]).tobytes()}
        self.size = 0

    def _segment(self, words: list[str]) -> None:
        for word, ids in zip(words, self.model.encode(words, num_threads=1)):
            self.table[word] = stored = array("i", ids).tobytes()
            self.size += getsizeof(word) + getsizeof(stored) + ENTRY_BYTES

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        if self.size > MOST_BYTES:
            self._clear()
        texts = [" " + text.replace(MARKER, " ") if text else "" for text in texts]
        words = [SPACED.findall(text) if "  " in text else text.split(" ")[1:] for text in texts]
        if new := set(chain.from_iterable(words)) - self.table.keys():
            self._segment(list(new))
        return [b"".join(map(self.table.__getitem__, found)) for found in words]


@functools.lru_cache(maxsize=2)
def marked_words(path: str) -> MarkedWords:
    """The model at ``path``; a Python worker keeps it, with the words it has met, for later tasks."""
    return MarkedWords(path)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """One row per document: doc_id and ids, an array, without begin or end ids.

    ``model`` is the path of a SentencePiece model, readable on every machine; one whose
    pieces cross words is refused. Rows may repeat ids or have none. A null or empty
    text has no ids. Columns other than doc_id and text are ignored.
    """
    kind, arrow_kind = id_types(documents, "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = marked_words(model)
        for batch in batches:
            texts = texts_of(batch)
            for part in groups_of(texts):
                ids = words.encode(texts[part])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.record_batch({
                    "doc_id": batch.column(0)[part].cast(arrow_kind),
                    "ids": pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))})

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Adds to rows of doc_id and ids the text that the library decodes from the ids; null where ids are null."""
    kind = id_types(encoded, "doc_id")[0]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = marked_words(model).model
        for batch in batches:
            portions = np.asarray(batch.column(1).offsets) // TOGETHER
            for begin, end in pairwise([*np.unique(portions[:-1], return_index=True)[1], len(batch)]):
                part = batch[begin:end]
                texts = [None if ids is None else library.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def document_pieces(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text decoded from them."""
    path = tokenizer_path(model)
    decoded = decode_pieces(encode_pieces(read_table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
