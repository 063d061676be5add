"""Token counts, packing and token files, each against the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm.byte_bpe import ByteBpe
from logweave.llm.packing import closest_fill, digests, pack, plan_windows
from logweave.llm.token_counts import count_tokens
from logweave.llm.token_files import canonical_codes, code_lengths, read_token_files, write_token_files


def expected(documents, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = documents.select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "", library.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


def test_transducers_agree_with_the_library_on_random_texts(tokenizer):
    random.seed(7)
    parts = ["'", "s", "t", "re", "ve", "ll", "m", "d", "r", "v", "e", "l", " ", "  ", "\n", "\t", " ", "a", "é",
             "1", "²", "!", "-", "́", "字", "😀", "　", "\x85", "\x00", "<|endoftext|>", "<|", "A", "​"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(20_000)]
    counts, ids = ByteBpe(tokenizer).encode(texts)
    want = [e.ids for e in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_long_texts_cross_segments(tokenizer, monkeypatch):
    monkeypatch.setattr("logweave.llm.byte_bpe.SEGMENT", 64)
    random.seed(3)
    texts = ["".join(random.choices(["word", " ", "'re", "\n", "  ", "9", "?!"], k=400)), "x" * 1000, " " * 1000]
    counts, ids = ByteBpe(tokenizer).encode(texts)
    want = [e.ids for e in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_other_tokenizers_are_refused(tokenizer):
    with pytest.raises(ValueError):
        ByteBpe(tokenizer.replace("byte_bpe_50k", "word_bpe_49k"))


def test_token_counts(documents, tokenizer):
    want = Counter((d, len(t.encode()), len(ids), len(ids) > 100) for d, t, ids in expected(documents, tokenizer))
    assert Counter(map(tuple, count_tokens(documents, tokenizer, limit=100).collect())) == want
    assert count_tokens(documents.limit(0), tokenizer).count() == 0


def test_closest_fill_is_optimal():
    random.seed(1)
    for _ in range(300):
        counts = Counter(random.choices(range(1, 30), k=random.randint(1, 8)))
        room = random.randint(0, 60)
        sums = {0}
        for size in counts.elements():
            sums |= {s + size for s in sums if s + size <= room}
        used = closest_fill(counts, sorted(counts), room)
        assert sum(n * times for n, times in used.items()) == max(sums)
        assert all(times <= counts[n] for n, times in used.items())


def test_windows_use_every_item_once():
    random.seed(2)
    sizes = [random.randint(1, 99) for _ in range(1000)] + [70] * 500
    filled, loose = plan_windows(sizes, 100)
    assert sorted([i for w in filled for i in w] + loose) == list(range(1500))
    assert all(sum(sizes[i] for i in w) == 100 for w in filled)


def test_packing_keeps_every_token_once(documents, tokenizer):
    pieces = pack(documents, tokenizer, window=256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, p.ids))
    for spans in sequences.values():
        ends = [0] + [a + n for a, n in sorted(spans)]
        assert ends[:-1] == [a for a, _ in sorted(spans)]
        assert ends[-1] == 256 or ends[-1] < 256 and ends[-1] & (ends[-1] - 1) == 0
    want = Counter((d, np.array([*ids, 1], "<u4").tobytes()) for d, _, ids in expected(documents, tokenizer))
    got = Counter()
    for (doc_id, tokens), parts in texts.items():
        data = b"".join(ids for _, ids in sorted(parts))
        copies = len(data) // (4 * tokens)
        got[doc_id, data] += copies
    assert got == want
    assert pack(documents.limit(0), tokenizer).count() == 0
    one = digests(pack(documents.where("doc_id = 0"), tokenizer)).orderBy("start").first()
    assert one.ids_crc32 == zlib.crc32(next(p.ids for p in pack(documents.where("doc_id = 0"), tokenizer)
                                            .orderBy("start").collect()))


def test_code_lengths_are_optimal_and_limited():
    random.seed(5)
    for longest in (4, 6, 30):
        counts = np.array([random.choice([0, 1, 2, 5, 40, 900]) for _ in range(16)])
        lengths = code_lengths(counts, longest)
        assert set(np.flatnonzero(lengths)) == set(np.flatnonzero(counts))
        assert lengths.max() <= longest
        assert sum(2.0 ** -n for n in lengths if n) <= 1
        if longest == 30:
            import heapq
            heap = [int(c) for c in counts if c]
            heapq.heapify(heap)
            cost = 0
            while len(heap) > 1:
                both = heapq.heappop(heap) + heapq.heappop(heap)
                cost += both
                heapq.heappush(heap, both)
            assert (lengths * counts).sum() == cost
    codes = canonical_codes(np.array([2, 1, 3, 3, 0]))
    assert codes.tolist()[:4] == [0b10, 0b0, 0b110, 0b111]


@pytest.mark.parametrize("file_tokens", [1 << 24, 20_000])
def test_token_files_round_trip(spark, documents, tokenizer, workdir, file_tokens):
    write_token_files(documents, f"{workdir}/files", tokenizer, file_tokens=file_tokens)
    rows = read_token_files(spark, f"{workdir}/files").orderBy("start").collect()
    want = Counter((d, np.array([*ids, 2], "<u4").tobytes()) for d, _, ids in expected(documents, tokenizer))
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == want
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda d: -1 if d is None else d)
    at = 0
    for r in rows:
        assert (r.start, 4 * r.n_tokens) == (at, len(r.ids))
        at += r.n_tokens


def test_empty_table_gives_empty_files(spark, documents, tokenizer, workdir):
    write_token_files(documents.limit(0), f"{workdir}/files", tokenizer)
    assert read_token_files(spark, f"{workdir}/files").count() == 0
