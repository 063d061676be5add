"""Token-id files: every document's ids, Huffman-coded, in ascending order of document id.

Ids are counted over the whole corpus, and a canonical Huffman code with a limit
on its code lengths is made from the counts; the lengths alone define it. Files
are Parquet with one row per segment of about a million tokens: the segment's
documents and their token counts, the code bits of all their ids, and the bit
offset of every block of 256 ids. Blocks are independent. A reader decodes all
blocks of a segment side by side, one table look-up per id.

A folder holds ``segments`` (the files), ``code`` (id and code length) and
``waiting``, the ids as they were before the code was known; it can be deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from logweave.llm.arrow import batch_of, id_types, texts_of
from logweave.llm.byte_bpe import ragged
from logweave.llm.token_counts import byte_bpe, tokenizer_path
from logweave.session import new_run_dir, read_table

BLOCK = 256
SEGMENT = 1 << 20
LONGEST_CODE = 18


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``longest`` bits; 0 where the count is 0.

    Package-merge: on each level the cheapest pairs of the level before are
    packed and merged with the single ids. The cheapest 2n - 2 items of the last
    level say how often each id is taken, which is its code length.
    """
    ids = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    longest = max(longest, int(len(ids) - 1).bit_length())
    ids = ids[np.argsort(counts[ids], kind="stable")]
    single = counts[ids].astype(np.int64)
    weights, packed = single, []
    for _ in range(longest - 1):
        pairs = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        packed.append(order >= len(single))
        weights = both[order]
    take = 2 * len(ids) - 2
    for pair in reversed(packed):
        pairs = int(pair[:take].sum())
        lengths[ids[:take - pairs]] += 1
        take = 2 * pairs
    lengths[ids[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = int(lengths.max(initial=0))
    steps = 1 << (width - lengths[order])  # share of the code space, in leaves of the full tree
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (width - lengths[order])
    return codes


def ids_of(batch: pa.RecordBatch, kind: str) -> np.ndarray:
    """All ids of a batch of documents, one after the other."""
    return np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of documents in parts of at most a segment's tokens, or of one document."""
    for batch in batches:
        total = np.cumsum(batch.column("tokens").to_numpy())
        at = 0
        while at < len(total):
            limit = SEGMENT + (int(total[at - 1]) if at else 0)
            to = max(at + 1, int(np.searchsorted(total, limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def blocks_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token and size of each block, where every document begins a new block."""
    blocks = -(-tokens // BLOCK)
    inside = BLOCK * ragged(np.zeros_like(blocks), blocks)
    return (np.repeat(np.cumsum(tokens) - tokens, blocks) + inside,
            np.minimum(np.repeat(tokens, blocks) - inside, BLOCK))


def encode_bits(ids: np.ndarray, tokens: np.ndarray, codes: np.ndarray,
                lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code bits of documents of at least one id each, laid end to end.

    Gives 32-bit words, the word at which each document begins and after the last,
    and the bit offset of each block.
    """
    size = lengths[ids]
    begin = np.cumsum(size)
    ends = np.cumsum(tokens)
    bits = np.diff(begin[ends - 1], prepend=0)
    words = np.concatenate([[0], np.cumsum(-(-bits // 32))])
    begin += np.repeat(words[:-1] * 32 - np.cumsum(bits) + bits, tokens) - size
    word = begin >> 5
    bits = codes[ids] << (64 - (begin & 31) - size).astype(np.uint64)
    # Codes share no bits, so sums stand for unions; each is under 2**32 and exact.
    high = np.bincount(word, bits >> np.uint64(32), words[-1] + 1)
    low = np.bincount(word + 1, bits & np.uint64(0xFFFFFFFF), words[-1] + 1)
    return (high + low)[:words[-1]].astype(">u4"), words, begin[blocks_of(tokens)[0]]


class Decoder:
    """Table-driven decoding: the next bits of a block look up an id and its code length."""

    def __init__(self, lengths: np.ndarray):
        self.width = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.ids = np.repeat(order, 1 << (self.width - lengths[order])).astype(np.int32)
        self.ids = np.append(self.ids, np.zeros((1 << self.width) - len(self.ids), np.int32))
        self.lengths = lengths

    def decode(self, bits: bytes, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """All ids of blocks that hold ``sizes`` ids and begin at these bit offsets."""
        data = np.append(np.frombuffer(bits, ">u4"), 0).astype(np.uint64)
        windows = data[:-1] << np.uint64(32) | data[1:]
        order = np.argsort(-sizes, kind="stable")
        at, out = offsets[order], np.zeros((BLOCK, len(sizes)), np.int32)
        active = np.searchsorted(-sizes[order], -np.arange(BLOCK))  # blocks with more than i ids
        shift, mask = 64 - self.width, np.uint64((1 << self.width) - 1)
        for i, blocks in enumerate(active.tolist()):
            at = at[:blocks]
            ids = self.ids[windows[at >> 5] >> (shift - (at & 31)).astype(np.uint64) & mask]
            out[i, order[:blocks]] = ids
            at = at + self.lengths[ids]
        return out.T[np.arange(BLOCK) < sizes[:, None]]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      file_tokens: int = 1 << 24) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to a new folder.

    ``documents`` needs a whole-number doc_id and text; ``tokenizer`` is the path of a
    byte-level BPE file. A null or empty text gives ``end_id`` alone. Null document
    ids come first, and rows with equal ids are all kept. A file holds about
    ``file_tokens`` ids. An empty table gives an empty folder of files.
    """
    spark = documents.sparkSession
    kind, arrow_kind = id_types(documents, "doc_id")
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    narrow = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)
        schema = pa.schema([("doc_id", arrow_kind), ("tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for group in bpe.groups(texts_of(batch)):
                counts, ids = bpe.encode(group)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(narrow)
                ends = np.cumsum(counts + 1)
                yield batch_of([(doc_id, b - a, ids[a:b].tobytes()) for doc_id, a, b
                                in zip(doc_ids[at:], (ends - counts - 1).tolist(), ends.tolist())], schema)
                at += len(group)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in portions(batches):
            total += np.bincount(ids_of(batch, narrow), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used, "times": total[used]})

    # Ids wait in a table of their own, so that texts are tokenized once.
    waiting = f"{path}/waiting"
    (documents.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {kind}, tokens long, ids binary")
     .write.option("compression", "zstd").parquet(waiting))
    ids = spark.read.parquet(waiting)
    totals = (ids.select("tokens", "ids").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times"))
              .collect())  # at most one row per id of the vocabulary
    counts = np.zeros(vocabulary, np.int64)
    for token, times in totals:
        counts[token] = times
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    files = int(counts.sum()) // file_tokens + 1
    cuts = ids.agg(F.percentile_approx("doc_id", [i / files for i in range(1, files)] or [0.5])).first()[0]
    cuts = np.array(cuts[:files - 1] if cuts else [], np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.int32()), ("doc_id", arrow_kind), ("tokens", pa.int64()),
                            ("bits", pa.binary()), ("blocks", pa.list_(pa.int64()))])
        for batch in portions(batches):
            tokens = batch.column("tokens").to_numpy()
            doc_ids = batch.column("doc_id").to_pylist()
            words, begin, blocks = encode_bits(ids_of(batch, narrow), tokens, codes, lengths)
            file = [0 if d is None else int(np.searchsorted(cuts, d)) for d in doc_ids]
            first = np.concatenate([[0], np.cumsum(-(-tokens // BLOCK))]).tolist()
            yield batch_of([(f, d, n, words[a:b].tobytes(), blocks[i:j] - 32 * a) for f, d, n, a, b, i, j in zip(
                file, doc_ids, tokens.tolist(), begin.tolist(), begin[1:].tolist(), first, first[1:])], schema)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of one file, in order, gathered into segments."""
        schema = pa.schema([("file", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(arrow_kind)),
                            ("tokens", pa.list_(pa.int64())), ("bits", pa.binary()), ("blocks", pa.list_(pa.int64()))])
        rows, size, first = [], 0, 0

        def segment() -> pa.RecordBatch:
            file, doc_ids, tokens, bits, blocks = zip(*rows)
            base = np.cumsum([0, *map(len, bits)]) * 8
            return batch_of([(file[0], first, doc_ids, tokens, b"".join(bits),
                              np.concatenate([np.array(b) + at for b, at in zip(blocks, base)]))], schema)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                size += row[2]
                if size >= SEGMENT:
                    yield segment()
                    rows, size, first = [], 0, first + size
        if rows:
            yield segment()

    (ids.mapInArrow(encode, f"file int, doc_id {kind}, tokens long, bits binary, blocks array<long>")
     .repartitionById(files, "file").sortWithinPartitions("doc_id", "tokens", "bits")
     .mapInArrow(segments, f"file int, first long, doc_ids array<{kind}>, tokens array<long>, bits binary, "
                           "blocks array<long>")
     .write.option("compression", "none").parquet(f"{path}/segments"))
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, length int") \
        .coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, start, n_tokens, ids.

    start is the number of ids of all documents before it; ids are little-endian
    unsigned 32-bit numbers.
    """
    code = spark.read.parquet(f"{path}/code").collect()  # at most one row per id of the vocabulary
    lengths = np.zeros(max((r.id for r in code), default=0) + 1, np.int64)
    for token, length in code:
        lengths[token] = length
    files = spark.read.parquet(f"{path}/segments")
    sizes = files.groupBy("file").agg(
        F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b))).collect()  # one row per file
    before, total = {}, 0
    for file, tokens in sorted(sizes):
        before[file], total = total, total + tokens
    element = files.schema["doc_ids"].dataType.elementType
    schema = pa.schema([("doc_id", to_arrow_type(element)), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids", pa.binary())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                file, first, doc_ids, tokens, bits, blocks = (c[i] for c in batch.columns)
                tokens = tokens.values.to_numpy()
                ids = decoder.decode(bits.as_buffer(), blocks.values.to_numpy(), blocks_of(tokens)[1]).astype("<u4")
                ends = np.cumsum(tokens)
                start = before[file.as_py()] + first.as_py()
                yield batch_of([(d, start + b - n, n, ids[b - n:b].tobytes()) for d, b, n in zip(
                    doc_ids.as_py(), ends.tolist(), tokens.tolist())], schema)

    return files.select("file", "first", "doc_ids", "tokens", "bits", "blocks").mapInArrow(
        decode, f"doc_id {element.simpleString()}, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token-id files and reads them back, with a checksum of each document's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
