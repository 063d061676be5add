"""The documents that match a set of search items best, by the terms they share.

A term's impact on a document grows with its rarity and its occurrences, and shrinks
with the document's length; a score is the sum of the impacts of an item's terms. A
document's impacts are folded into a sketch: every term hashes to one of its
coordinates, which holds the greatest impact among its terms. Looked up for the terms
of an item, the sketch bounds the score from above. One matrix product gives the
bounds of many documents for all items. Documents are then scored exactly by
descending bound, until the bound falls below the scores already found.

Each task keeps its best documents per item, so only these are shuffled.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.arrow import batch_of, id_types, texts_of
from logweave.session import read_table

WIDTH = 1024  # coordinates of a sketch
TOGETHER = 1024  # documents whose bounds are computed at once
# Bytes of terms: digits, letters in lower case, and all of characters beyond ASCII. Others part terms.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: str | None) -> Counter[bytes]:
    """The terms of a text with their occurrences."""
    return Counter((text or "").encode().translate(TERM_BYTES).split())


def item_blocks(items: DataFrame, most_characters: int) -> Iterator[list[Row]]:
    """Distinct items in blocks of about ``most_characters``, small enough to give to every task."""
    items = items.select("item_id", "text").distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // most_characters + 1
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()


def statistics(documents: DataFrame, vocabulary: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms of all documents, and the number of documents that hold each given term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes | None] = Counter()
        length = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                terms = terms_of(text)
                if terms:
                    seen[None] += 1
                    length += terms.total()
                    seen.update(terms.keys() & vocabulary)
        yield pa.record_batch({"term": pa.array([*seen, b""], pa.binary()),
                               "n": pa.array([*seen.values(), length], pa.int64())})

    counts = dict(documents.select("text").mapInArrow(count, "term binary, n long")
                  .groupBy("term").agg(F.sum("n")).collect())  # a row per term of the items at most
    counts = {term if term is None else bytes(term): n for term, n in counts.items()}
    return counts.pop(None, 0), counts.pop(b"", 0), counts


class Impacts:
    """Impacts of the items' terms on documents, as whole numbers."""

    def __init__(self, documents: int, length: int, frequencies: dict[bytes, int]):
        self.documents, self.length = documents, length
        weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for term, df in frequencies.items()}
        self.weights = {term: weight for term, weight in weights.items() if weight > 0}

    def of(self, terms: Counter[bytes]) -> dict[bytes, int]:
        damping = 8 * (25 + 75 * terms.total() * self.documents // self.length)
        return {term: self.weights[term] * (1_000_000_000 * terms[term] // (1000 * terms[term] + damping))
                for term in terms.keys() & self.weights.keys()}


class BestDocuments:
    """The ``k`` best documents for each item among those added."""

    def __init__(self, items: list[Counter[bytes]], k: int):
        self.items, self.k = items, k
        self.lookups = np.zeros((WIDTH, len(items)))
        for i, terms in enumerate(items):
            for term, times in terms.items():
                self.lookups[zlib.crc32(term) % WIDTH, i] += times
        self.best: list[list[tuple[int, float, int | None]]] = [[] for _ in items]  # heaps: the worst is first
        self.least = np.ones(len(items))
        self.waiting: list[tuple[int | None, dict[bytes, int]]] = []
        self.scored = 0

    def add(self, doc_id: int | None, impacts: dict[bytes, int]) -> None:
        if impacts:
            self.waiting.append((doc_id, impacts))
            if len(self.waiting) == TOGETHER:
                self.score()

    def bounds(self) -> np.ndarray:
        """Upper bounds of the scores of waiting documents: (documents, items)."""
        rows = np.repeat(np.arange(len(self.waiting)), [len(impacts) for _, impacts in self.waiting])
        places = [zlib.crc32(term) % WIDTH for _, impacts in self.waiting for term in impacts]
        sketches = np.zeros((len(self.waiting), WIDTH))
        np.maximum.at(sketches, (rows, places), [x for _, impacts in self.waiting for x in impacts.values()])
        return sketches @ self.lookups * (1 + 1e-9)  # sums of very long items may round down

    def score(self) -> None:
        """Score waiting documents whose bounds allow them among the best."""
        if not self.waiting:
            return
        bounds = self.bounds()
        for i, terms in enumerate(self.items):
            best, column = self.best[i], bounds[:, i]
            near = np.flatnonzero(column >= self.least[i])
            for at in near[np.argsort(-column[near])]:
                if column[at] < self.least[i]:
                    break
                doc_id, impacts = self.waiting[at]
                score = sum(times * impacts.get(term, 0) for term, times in terms.items())
                self.scored += 1
                if score > 0:
                    entry = (score, -math.inf if doc_id is None else -doc_id, doc_id)
                    if len(best) < self.k:
                        heapq.heappush(best, entry)
                    elif entry[:2] > best[0][:2]:
                        heapq.heapreplace(best, entry)
                    if len(best) == self.k:
                        self.least[i] = best[0][0]
        self.waiting = []


def search(documents: DataFrame, items: DataFrame, k: int = 10, most_characters: int = 8_000_000) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank from 1, doc_id, score.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower
    case; an item's repeated terms count as often as they occur. Equal scores rank by
    ascending doc_id, a document without an id last; only scores above 0 count, so
    items and documents without terms (null and empty texts) have no rows. Repeated
    items count once. Rows that repeat a document's id are documents of their own.
    Other columns are ignored. Items are searched in blocks of ``most_characters``.
    """
    doc_kind, item_kind = id_types(documents, "doc_id"), id_types(items, "item_id")
    schema = pa.schema([("item", pa.int32()), ("item_id", item_kind[1]), ("doc_id", doc_kind[1]), ("score", pa.int64())])
    ranked = None
    for rows in item_blocks(items, most_characters):
        terms = [terms_of(row.text) for row in rows]
        impacts = Impacts(*statistics(documents, set().union(*terms)))

        def best_of_task(batches: Iterator[pa.RecordBatch], rows=rows, terms=terms, impacts=impacts):
            found = BestDocuments(terms, k)
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch)):
                    if counts := terms_of(text):
                        found.add(doc_id, impacts.of(counts))
            found.score()
            out = [(i, rows[i].item_id, doc_id, score) for i, best in enumerate(found.best) for score, _, doc_id in best]
            if out:
                yield batch_of(out, schema)

        scores = documents.select("doc_id", "text").mapInArrow(
            best_of_task, f"item int, item_id {item_kind[0]}, doc_id {doc_kind[0]}, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        block = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "item_id", "rank", "doc_id", "score")
        ranked = block if ranked is None else ranked.unionByName(block)
    return ranked


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
