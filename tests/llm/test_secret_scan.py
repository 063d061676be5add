"""Secret spans against Python's regular expressions. All credentials here are made up for the test."""

import base64
import random
import hashlib
import re
import time

from logweave.llm.secret_scan import KINDS, scan_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known(text):
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def test_known_forms_match_plain_regular_expressions(spark):
    random.seed(9)
    parts = ["password", "TOKEN", "api_key", "apikey", "secret", "=", ": ", '"', "'", " ", "abc", "abcdefgh", "AKIA",
             "ABCDEFGHIJ12", "é", "😀", "0123456789abcdef" * 2, "deadbeef", ".", "\n", "short", "AKIAAKIA"]
    texts = [None, "", *("".join(random.choices(parts, k=random.randint(1, 25))) for _ in range(2000))]
    table = spark.createDataFrame(list(enumerate(texts)) + [(None, "token=abcdefgh1"), (5, "")],
                                  "doc_id long, text string").repartition(4)
    rows = scan_secrets(table).collect()
    assert len(rows) == len(texts) + 2
    got = {r.doc_id: r.spans for r in rows if r.doc_id not in (None, 5)}
    for i, text in enumerate(texts):
        if i != 5:
            assert [tuple(s) for s in got[i] if s.kind < 3] == known(text or ""), text
            assert got[i] == sorted(got[i], key=lambda s: (s.start, s.kind))


def test_random_strings_are_told_from_words(spark):
    rng = random.Random(10)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(200)]
    words = ["internationalisation", "counterrevolutionaries", "path/to/some/other/place", "well-known-and-well-liked",
             "Donaudampfschifffahrtsgesellschaft", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "--------------------------------"]
    rows = [(i, f"the key {key} is here") for i, key in enumerate(keys)]
    rows += [(1000 + i, f"a {words[i % len(words)]} of note") for i in range(700)]
    spans = {r.doc_id: r.spans for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    hits = [any(KINDS[s.kind] == "random" and (s.start, s.end) == (8, 48) for s in spans[i]) for i in range(200)]
    false = [bool(spans[1000 + i]) for i in range(700)]
    assert sum(hits) >= 190
    assert sum(false) / len(false) < 0.2


def test_random_keys_of_every_encoding_are_found(spark):
    rng = random.Random(11)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    encodings = {"decimal": digits, "hex": digits + "ABCDEF", "base32": upper + "234567",
                 "lower base32": lower + "234567", "lower alphanumeric": lower + digits,
                 "upper alphanumeric": upper + digits, "base62": lower + upper + digits,
                 "base64": lower + upper + digits + "+/"}
    kinds = [(name, size) for name in encodings for size in (24, 32, 40, 64, 200) for _ in range(60)]
    rows = [(i, f"the key {''.join(rng.choices(encodings[name], k=size))} is here") for i, (name, size) in
            enumerate(kinds)]
    rows += [(-1 - i, "a " + "-".join(["well", "known", "and", "liked"] * (1 + i % 10)) + " name") for i in range(2000)]
    found = {r.doc_id for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.spans}
    for kind in set(kinds):
        ids = [i for i, k in enumerate(kinds) if k == kind]
        assert len(found.intersection(ids)) >= 0.9 * len(ids), kind


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string, spans string")).count() == 0


def test_texts_with_very_many_matches_take_seconds(spark):
    """Checksum lines, made up here."""
    lines = [f"{hashlib.sha256(str(i).encode()).hexdigest()}  ä/file-{i}" for i in range(20_000)]
    table = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    began = time.monotonic()
    spans = scan_secrets(table).first().spans
    assert time.monotonic() - began < 60
    at = 0
    for line, span in zip(lines, [s for s in spans if s.kind == 2], strict=True):
        assert (span.start, span.end) == (at, at + 64)
        at += len(line) + 1
