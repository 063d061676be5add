"""Packing documents into training sequences of one length, by minimum bin slack.

Whole windows are cut off long documents first. The rest of each document is
shorter than a window; the task that read it gathers a block of such rests and
plans their windows. The longest rest opens a window, and a subset-sum dynamic
program over the lengths that are left (a bitset in one integer, one bit per
sum) finds which of them fill it closest to capacity. Backtracking tells how
many of each length that takes, and the same fill is used as often as the counts
allow. Rests that leave slack are laid end to end and cut at window ends.

A block has a bounded number of rests, so memory does not grow with the input,
and no rows are shuffled. Only the last few rests of a task can fail to fill a
window; they are cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.arrow import batch_of, id_types, texts_of
from logweave.llm.token_counts import byte_bpe, tokenizer_path
from logweave.session import read_table

BLOCK = 4096
ROWS_OUT = 1024
SEQUENCES_BITS = 40  # of a sequence id; the task's number stands above them


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many of each length add up closest to ``room`` without passing it.

    ``lengths`` are the keys of ``counts`` in ascending order.
    """
    reached, full, steps = 1, 1 << room, []
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << length * times) & (2 * full - 1)
            left -= times
            times *= 2
        if reached & full:
            break
    total, used = reached.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] += times
            total -= length * times
    return used


def plan_windows(sizes: list[int], window: int) -> tuple[list[list[int]], list[int]]:
    """Windows that are filled exactly, and the items left over; both as positions in ``sizes``."""
    items = defaultdict(list)
    for i, size in enumerate(sizes):
        items[size].append(i)
    counts = {size: len(group) for size, group in items.items()}
    lengths: list[int] = []
    for size in counts:
        insort(lengths, size)
    filled, loose = [], []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        used = closest_fill(counts, [n for n in lengths if counts[n]], window - longest)
        counts[longest] += 1
        used[longest] += 1
        exact = sum(n * times for n, times in used.items()) == window
        for _ in range(min(counts[n] // times for n, times in used.items())):
            chosen = [items[n].pop() for n, times in used.items() for _ in range(times)]
            filled.append(chosen) if exact else loose.extend(chosen)
        for n in used:
            counts[n] = len(items[n])
        lengths = [n for n in lengths if counts[n]]
    return filled, loose


class Packer:
    """Packs token arrays that arrive one after another. A piece is (document, start, ids)."""

    def __init__(self, window: int):
        self.window, self.rests = window, []

    def add(self, document: tuple, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Take a document; give the sequences that are complete, as lists of pieces."""
        whole = len(ids) - len(ids) % self.window
        for at in range(0, whole, self.window):
            yield [(document, at, ids[at:at + self.window])]
        if whole < len(ids):
            self.rests.append((document, whole, ids[whole:].copy()))
        if len(self.rests) >= BLOCK:
            yield from self.plan(last=False)

    def plan(self, last: bool) -> Iterator[list[tuple]]:
        filled, loose = plan_windows([len(ids) for _, _, ids in self.rests], self.window)
        for chosen in filled:
            yield [self.rests[i] for i in chosen]
        loose = [self.rests[i] for i in loose]
        total = sum(len(ids) for _, _, ids in loose)
        sizes = [self.window] * (total // self.window)
        if last:
            rest = total % self.window
            sizes += [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        loose.reverse()
        for size in sizes:
            sequence = []
            while size:
                document, start, ids = loose.pop()
                sequence.append((document, start, ids[:size]))
                if len(ids) > size:
                    loose.append((document, start + size, ids[size:]))
                size -= len(sequence[-1][2])
            yield sequence
        self.rests = loose


def pack(documents: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Sequences of ``window`` tokens that hold every token of every document once.

    One row comes out per piece of a document: doc_id; start, the document's tokens
    before it; length; ids, its token ids as little-endian unsigned 32-bit numbers;
    doc_tokens; sequence_id, the sequence that it is in; offset, its place there.

    ``tokenizer`` is the path of a byte-level BPE file. Each document ends in
    ``end_id``, so a null or empty text still gives one token. Rows with equal ids or
    texts are packed one by one. Sequences have exactly ``window`` tokens, except for a few at
    the end of each task whose lengths are smaller powers of two.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, packer = byte_bpe(tokenizer), Packer(window)
        sequence_id = TaskContext.get().partitionId() << SEQUENCES_BITS
        rows: list[tuple] = []

        def sequences() -> Iterator[list[tuple]]:
            for batch in batches:
                doc_ids, at = batch.column(0).to_pylist(), 0
                for group in bpe.groups(texts_of(batch)):
                    counts, ids = bpe.encode(group)
                    ends = np.cumsum(counts)
                    for doc_id, a, b in zip(doc_ids[at:], (ends - counts).tolist(), ends.tolist()):
                        yield from packer.add((doc_id, b - a + 1), np.append(ids[a:b], np.int32(end_id)))
                    at += len(group)
            yield from packer.plan(last=True)

        for sequence in sequences():
            offset = 0
            for (doc_id, tokens), start, ids in sequence:
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), tokens, sequence_id, offset))
                offset += len(ids)
            sequence_id += 1
            if len(rows) >= ROWS_OUT:
                yield batch_of(rows, schema)
                rows.clear()
        if rows:
            yield batch_of(rows, schema)

    kind, arrow_kind = id_types(documents, "doc_id")
    schema = pa.schema([("doc_id", arrow_kind), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in 2,048-token sequences, with a checksum of its ids."""
    return digests(pack(read_table(spark, folder, "documents"), tokenizer_path()))


def digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
