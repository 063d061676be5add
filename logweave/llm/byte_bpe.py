"""Byte-level BPE over many texts at once, by two finite-state transducers.

The first transducer reads characters. It has eleven states, follows the
tokenizer's splitting rule (words, numbers, other signs, white space and English
contractions) and marks on each transition where a piece starts. Texts are laid
end to end and cut into equal chunks; a chunk is read from every possible state
at once, which gives its state map, and a parallel prefix scan over the maps
tells the state in which each chunk really begins.

Merges never cross a piece, so the second transducer is back in its only state
after each piece. Its transitions read whole pieces and carry the token ids that
a piece emits. They are compiled from the tokenizer when a piece first appears.

Equal pieces are recognised by a 64-bit polynomial hash of their characters.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

# Character classes. SHORT, RV, E and L are the letters that take part in contractions.
LETTER, SHORT, RV, E, L, NUMBER, OTHER, QUOTE, SPACE, BLANK, END = range(11)
UNKNOWN = 255
LETTERS = {LETTER, SHORT, RV, E, L}

# States: what the last character belongs to. ONE_ and MANY_ tell white space by its
# length, because a run gives its last character away when a word follows.
(START, IN_LETTERS, IN_NUMBER, IN_OTHER, ONE_SPACE, ONE_BLANK, MANY_SPACE, MANY_BLANK,
 AT_QUOTE, QUOTE_RV, QUOTE_L) = range(11)
STATES = 11

# What a transition marks: a piece starts at this character, or at the one before.
HERE, BEFORE = 1, 2

TEXT_END = "\ud800"  # lone surrogates never occur in valid text
FIRST_SPECIAL = 0xD801
CHUNK = 256
SEGMENT = 1 << 20
MAX_PIECES = 2_000_000
# Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
ALPHABET = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
END_IN_ALPHABET = TEXT_END.encode("utf-8", "surrogatepass").decode("latin-1").translate(ALPHABET)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _begin(kind: int) -> int:
    """State after a character that starts a piece."""
    if kind in LETTERS:
        return IN_LETTERS
    return {NUMBER: IN_NUMBER, OTHER: IN_OTHER, QUOTE: AT_QUOTE, SPACE: ONE_SPACE,
            BLANK: ONE_BLANK, END: START}[kind]


def _joined(kind: int) -> int:
    """State after a character that a space before it belongs to."""
    return IN_OTHER if kind == QUOTE else _begin(kind)


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and marks of the splitting transducer."""
    white = kind in (SPACE, BLANK)
    if state == IN_LETTERS and kind in LETTERS or state == IN_NUMBER and kind == NUMBER:
        return state, 0
    if state in (IN_OTHER, AT_QUOTE) and kind in (OTHER, QUOTE):
        return IN_OTHER, 0
    if state == AT_QUOTE and kind in (SHORT, RV, L):
        return {SHORT: START, RV: QUOTE_RV, L: QUOTE_L}[kind], 0
    if (state, kind) in ((QUOTE_RV, E), (QUOTE_L, L)):
        return START, 0
    if state in (QUOTE_RV, QUOTE_L):  # no contraction: the letter began a word
        after, marks = _step(IN_LETTERS, kind)
        return after, marks | BEFORE
    if state in (ONE_SPACE, ONE_BLANK, MANY_SPACE, MANY_BLANK) and kind != END:
        if white:
            return (MANY_SPACE if kind == SPACE else MANY_BLANK), 0
        last = BEFORE if state in (MANY_SPACE, MANY_BLANK) else 0
        if state in (ONE_SPACE, MANY_SPACE):
            return _joined(kind), last
        return _begin(kind), last | HERE
    return _begin(kind), HERE


_TABLE = [[_step(s, k) for k in range(11)] for s in range(STATES)]
NEXT = np.array([[t[0] for t in row] + [0] * 5 for row in _TABLE], np.uint8).ravel()
MARKS = np.array([[t[1] for t in row] + [0] * 5 for row in _TABLE], np.uint8).ravel()


def entry_states(kinds: np.ndarray) -> np.ndarray:
    """State in which each chunk begins. kinds: (chunk length, chunks) character classes."""
    width = kinds.shape[1]
    state = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], width, axis=1)
    for i, row in enumerate(kinds):
        state = NEXT[(state << 4) | row]
        if i % 16 == 15 and len(state) > 1 and (state == state[0]).all():
            state = state[:1]  # every way in has led to the same state
    maps = np.ascontiguousarray(np.broadcast_to(state, (STATES, width)).T)
    gap = 1
    while gap < width:  # after each round a map covers twice as many chunks
        maps[gap:] = np.take_along_axis(maps[gap:], maps[:-gap].astype(np.intp), axis=1)
        gap *= 2
    return np.concatenate([[START], maps[:-1, START]]).astype(np.uint8)


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions at which pieces start in a run of characters that begins a piece."""
    n = len(kinds)
    chunks = np.full(-(-n // CHUNK) * CHUNK, END, np.uint8)
    chunks[:n] = kinds
    chunks = np.ascontiguousarray(chunks.reshape(-1, CHUNK).T)
    state = entry_states(chunks)
    marks = np.empty_like(chunks)
    for i, row in enumerate(chunks):
        at = (state << 4) | row
        marks[i] = MARKS[at]
        state = NEXT[at]
    flat = np.append(marks.T.ravel()[:n], 0)
    return np.flatnonzero((flat[:-1] & HERE) | (flat[1:] & BEFORE))


def ragged(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indices begin[i], begin[i] + 1, ... with count[i] of them, for every i in turn."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(begin - (ends - count), count) + np.arange(total)


class ByteBpe:
    """Token ids and counts of texts, equal to those of the tokenizers library.

    Takes a byte-level BPE file of that library. Special strings in a text give
    their special token, as is the library's default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        rule = spec.get("pre_tokenizer") or {}
        if (spec["model"]["type"] != "BPE" or rule.get("type") != "ByteLevel" or spec.get("normalizer")
                or not rule.get("use_regex", True) or rule.get("add_prefix_space")):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = sorted(((t["content"], t["id"]) for t in spec["added_tokens"]),
                               key=lambda t: -len(t[0]))
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        for kind, letters in ((SHORT, "stmd"), (RV, "rv"), (E, "e"), (L, "l"), (QUOTE, "'"), (SPACE, " ")):
            self.kinds[[ord(c) for c in letters]] = kind
        self.kinds[0xD800:0xE000] = END
        power = np.full(SEGMENT, BASE, np.uint64)
        power[0] = 1
        self.power = np.cumprod(power, dtype=np.uint64)
        power[1:] = pow(BASE, -1, 1 << 64)
        self.inverse = np.cumprod(power, dtype=np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.known = np.array([~np.uint64(0)])  # sorted hashes; the last only ends the array
        self.rows = np.array([-1])
        self.begin = np.zeros(1 << 16, np.int64)
        self.count = np.zeros(1 << 16, np.int32)
        self.ids = np.zeros(1 << 18, np.int32)
        self.used = 0

    def _kinds(self, codes: np.ndarray) -> np.ndarray:
        kinds = self.kinds[codes]
        if (kinds == UNKNOWN).any():
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for code in np.unique(codes[kinds == UNKNOWN]).tolist():
                joins = (kind for kind, c in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
                         if len(split(c + chr(code))) == 1)
                self.kinds[code] = next(joins, BLANK)
            kinds = self.kinds[codes]
        return kinds

    def _model_ids(self, pieces: list[str]) -> list[list[int]]:
        """The merge rules' ids of each piece, given to the model in its alphabet for bytes."""
        text = TEXT_END.join(pieces).encode("utf-8", "surrogatepass").decode("latin-1").translate(ALPHABET)
        tokenize = self.tokenizer.model.tokenize
        return [[token.id for token in tokenize(piece)] for piece in text.split(END_IN_ALPHABET)]

    def _compile(self, hashes: np.ndarray, codes: np.ndarray, pieces: list[str]) -> np.ndarray:
        """Add transitions for new pieces, given with their first characters; return their rows."""
        signs = np.flatnonzero(self.kinds[codes] == END).tolist()
        for i in signs:
            pieces[i] = ""
        ids = self._model_ids(pieces)
        for i in signs:
            if codes[i] >= FIRST_SPECIAL:
                ids[i] = [self.specials[codes[i] - FIRST_SPECIAL][1]]
        counts = np.fromiter(map(len, ids), np.int32, len(ids))
        ids = np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum()))
        rows = np.arange(len(self.known), len(self.known) + len(pieces)) - 1
        while rows[-1] >= len(self.count):
            self.begin, self.count = (np.concatenate([a, np.zeros_like(a)]) for a in (self.begin, self.count))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.begin[rows] = self.used + np.cumsum(counts) - counts
        self.count[rows] = counts
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        order = np.argsort(hashes)
        to = np.searchsorted(self.known, hashes[order])
        self.rows = np.insert(self.rows, to, rows[order])
        self.known = np.insert(self.known, to, hashes[order])
        return rows

    def _hashes(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A hash for each piece that depends on its characters only."""
        if len(codes) > len(self.power):  # one piece longer than a segment
            return np.array([hash(codes[a:b].tobytes()) & 0xFFFFFFFFFFFFFFFF
                             for a, b in zip(starts, [*starts[1:], len(codes)])], np.uint64)
        total = np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * self.power[:len(codes)], dtype=np.uint64)
        total = np.append(total, total[-1])
        ends = np.append(starts[1:], len(codes))
        before = np.where(starts > 0, total[starts - 1], np.uint64(0))
        return (total[ends - 1] - before) * self.inverse[starts]

    def _pieces(self, text: str, counts_only: bool) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """For each segment: characters that start its pieces, token counts, and the ids."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        at, size = 0, SEGMENT
        while at < len(codes):
            part = codes[at:at + size]
            starts = piece_starts(self._kinds(part))
            if at + len(part) < len(codes):  # what follows may still change the last pieces
                if len(starts) < 4:
                    size *= 2
                    continue
                part, starts = part[:starts[-3]], starts[:-3]
            which, hashes = pd.factorize(self._hashes(part, starts))
            if len(self.known) + len(hashes) > MAX_PIECES:
                self._forget()
            at_key = np.searchsorted(self.known, hashes)
            rows = np.where(self.known[at_key] == hashes, self.rows[at_key], -1)
            new = np.flatnonzero(rows < 0)
            if len(new):
                first = np.empty(len(hashes), np.int64)
                first[which[::-1]] = np.arange(len(which))[::-1]
                first = first[new]
                begin, end = starts[first], np.append(starts[1:], len(part))[first]
                rows[new] = self._compile(hashes[new], part[begin], [
                    text[a:b] for a, b in zip((at + begin).tolist(), (at + end).tolist())])
            rows = rows[which]
            counts = self.count[rows]
            yield part[starts], counts, None if counts_only else self.ids[ragged(self.begin[rows], counts)]
            at, size = at + len(part), SEGMENT

    def _run(self, texts: list[str], counts_only: bool) -> tuple[np.ndarray, list[np.ndarray]]:
        joined = TEXT_END.join(texts) + TEXT_END
        for i, (content, _) in enumerate(self.specials):
            joined = joined.replace(content, chr(FIRST_SPECIAL + i))
        sums, ids, rest = [], [], 0
        for first, counts, some in self._pieces(joined, counts_only):
            total = np.cumsum(counts, dtype=np.int64) + rest
            ends = np.flatnonzero(first == ord(TEXT_END))
            sums.append(total[ends])
            rest = int(total[-1])
            ids.append(some)
        return np.diff(np.concatenate(sums), prepend=0), ids

    def groups(self, texts: list[str]) -> Iterable[list[str]]:
        """Texts in turn, in groups of about a segment."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text) + 1
            if size >= SEGMENT // 2:
                yield group
                group, size = [], 0
        if group:
            yield group

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        return np.concatenate([np.zeros(0, np.int64), *(self._run(g, True)[0] for g in self.groups(texts))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and the ids of all texts in one array."""
        runs = [self._run(g, False) for g in self.groups(texts)]
        return (np.concatenate([np.zeros(0, np.int64), *(r[0] for r in runs)]),
                np.concatenate([np.zeros(0, np.int32), *(x for r in runs for x in r[1])]))
