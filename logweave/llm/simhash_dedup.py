"""Near-duplicate documents by SimHash fingerprints and sharded BK-trees.

A fingerprint's 64 bits fall into five blocks. Two fingerprints that differ in at
most three bits agree in at least two blocks, so they meet in one of ten shards,
each named by two blocks and their values. A BK-tree per shard then finds the
neighbours exactly. Trees are built by the task that holds the shard, because
together they are as large as the corpus and so can't be broadcast.

Equal fingerprints are merged first: a shard then only holds fingerprints that
differ, however many copies a document has. A tree reports who belongs together,
not every pair, and chains that cross shards are joined at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweave.llm.arrow import id_types, texts_of
from logweave.llm.bk_forest import BkForest
from logweave.llm.rows import join_hot, keep_rows, text_mark
from logweave.operators.graph import connected_components
from logweave.session import read_table, stored

BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit and number of bits
SEED = 42
VOTES = 1 << 16


def fingerprint(text: str, words: int) -> int:
    """Majority of each bit over the hashes of the text's word shingles."""
    tokens = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES):
        bits = np.unpackbits(hashes[at:at + VOTES].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, mark (a hash of the text) and fingerprint as a signed 64-bit number."""
    kind = id_types(documents, "doc_id")[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text, words) for text in texts_of(batch)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "mark": batch.column(2),
                                   "fingerprint": prints.view(np.int64)})

    return documents.select("doc_id", "text", text_mark().alias("mark")).mapInArrow(
        run, f"doc_id {kind}, mark long, fingerprint long")


def shards(fingerprint: str = "fingerprint") -> Column:
    """The ten shards of a fingerprint, of which two fingerprints up to three bits apart share one."""
    block = [F.shiftrightunsigned(fingerprint, at).bitwiseAND((1 << size) - 1) for at, size in BLOCKS]
    return F.array(*(F.shiftleft(F.shiftleft(F.lit(i).cast("long"), 13) + block[a], 13) + block[b]
                     for i, (a, b) in enumerate(combinations(range(len(BLOCKS)), 2))))


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) between ids of differing fingerprints that connect all within ``radius`` bits."""
    if radius > 3:
        raise ValueError("five blocks find fingerprints up to three bits apart")
    kind, arrow_kind = id_types(prints, "doc_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            shard = table["shard"].to_numpy()
            if not len(shard):
                continue
            whole = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on
            rest = table.slice(whole).combine_chunks().to_batches()[0]
            if whole:
                yield linked(table.slice(0, whole))
        if rest is not None:
            yield linked(pa.Table.from_batches([rest]))

    def linked(table: pa.Table) -> pa.RecordBatch:
        forest = BkForest(table["fingerprint"].to_numpy().view(np.uint64), table["shard"].to_numpy())
        group = forest.groups(radius)
        member = np.flatnonzero(group != np.arange(len(group)))
        ids = table["doc_id"].combine_chunks()
        return pa.record_batch({"src": ids.take(pa.array(member)), "dst": ids.take(pa.array(group[member]))})

    return (prints.select(F.explode(shards()).alias("shard"), "fingerprint", "doc_id")
            .repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(search, f"src {kind}, dst {kind}"))


def near_groups(documents: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document with its fingerprint and its group of near-duplicates.

    doc_id, mark (a hash of the text), fingerprint, component_id: the smallest doc_id
    that links of at most ``radius`` differing bits lead to, its own included.

    Shingles have ``words`` words; a shorter text is one shingle, and a null, empty or
    blank text has fingerprint 0, which links like any other. Rows that repeat an id
    each have a row. A row without an id gets its fingerprint's group, but groups are
    never joined through it.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    distinct = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
                      "fingerprints")
    components = connected_components(links(distinct, radius))
    groups = distinct.join(components, F.col("doc_id") == F.col("vertex"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return join_hot(prints, groups, "fingerprint").select("doc_id", "mark", "fingerprint", "component_id")


def drop_near_copies(documents: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; rows without an id stay."""
    groups = near_groups(documents, words, radius)
    return keep_rows(documents, groups.where("doc_id is null or doc_id = component_id"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 3-word shingles, at most 3 of 64 fingerprint bits apart."""
    return near_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
