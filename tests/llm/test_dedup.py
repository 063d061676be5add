"""Exact and near duplicates against brute force on small invented texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash

from logweave.llm import exact_dedup
from logweave.llm.bk_forest import BkForest
from logweave.llm.exact_dedup import drop_copies, exact_groups
from logweave.llm.simhash_dedup import drop_near_copies, near_groups


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups(spark, documents):
    long = " ".join(f"word{i % 97} Apple" for i in range(3000))
    more = spark.createDataFrame([(900, "SAME text Twice", 0, 0), (901, "ÄPFEL", 0, 0), (902, "äpfel", 0, 0),
                                  (903, long, 0, 0), (904, long.upper(), 0, 0), (905, long + "x", 0, 0),
                                  (906, "x" * 20_000, 0, 0), (907, "x" * 20_000, 0, 0)], documents.schema)
    documents = documents.unionByName(more).unionByName(more.where("doc_id = 903"))
    groups = defaultdict(list)
    for r in documents.collect():
        groups[lowered(r.text)].append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    rows = exact_groups(documents).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    kept = [r for r in rows if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    left = drop_copies(documents)
    assert left.columns == documents.columns
    assert sorted(lowered(r.text) for r in left.collect()) == sorted(groups)
    assert exact_groups(documents.limit(0)).count() == 0


def test_contents_that_share_an_identifier_stay_apart(spark, monkeypatch):
    rows = [(1, "first"), (2, "second"), (3, "FIRST")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    everything = spark.sql("select xxhash64('first'), xxhash64('second')").first()
    monkeypatch.setattr(exact_dedup, "shared_identifiers", lambda _: list(everything))
    assert {(r.doc_id, r.keep_id) for r in exact_groups(texts).collect()} == {(1, 3), (2, 2), (3, 3)}


def test_forest_finds_all_neighbours():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    prints = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, (60, 2), dtype=np.uint64))
                                       .sum(axis=1, dtype=np.uint64) for c in centres]))
    tree = np.sort(rng.integers(0, 5, len(prints)))
    found = {(a, b) for q, n in BkForest(prints, tree).neighbours(np.arange(len(prints)), 3)
             for a, b in zip(q.tolist(), n.tolist())}
    apart = np.bitwise_count(prints[:, None] ^ prints[None])
    want = set(zip(*(x.tolist() for x in np.nonzero((apart <= 3) & (tree[:, None] == tree[None])))))
    assert found == want


def simhash(text):
    words = [w for w in lowered(text).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_brute_force(spark, documents):
    random.seed(6)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(12):
        text = random.choices(words, k=300)
        for copy in range(12):
            rows.append((1000 + 20 * group + copy, " ".join(text).upper() if copy % 3 else "\t".join(text), 0, 0))
            text[random.randrange(300)] = random.choice(words)
    documents = documents.unionByName(spark.createDataFrame(rows, documents.schema))
    texts = [(r.doc_id, simhash(r.text)) for r in documents.collect()]
    least = {f: f for _, f in texts}
    firsts = {f: min(i for i, g in texts if g == f and i is not None) for f in least
              if any(g == f and i is not None for i, g in texts)}
    label, changed = dict(firsts), True
    while changed:
        changed = False
        for a in firsts:
            for b in firsts:
                if (a ^ b).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    want = Counter((i, f, label.get(f)) for i, f in texts)
    got = near_groups(documents).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    assert len(set(label.values())) < len(label)  # some texts that differ are linked
    kept = drop_near_copies(documents).collect()
    assert {r.doc_id for r in kept if r.doc_id is not None} == set(label.values())
    assert near_groups(documents.limit(0)).count() == 0
