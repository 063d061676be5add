"""Finding secrets in texts: by known forms, and by how random a string looks.

Known forms are assignments to names like ``password``, access keys that begin with
AKIA, and long runs of hexadecimal digits. Any other run of 20 or more characters
that could encode a key is tested. Its encoding is inferred from its characters, and
three tests ask whether it could be drawn evenly from that alphabet: a chi-squared
test of its symbol counts, a runs test of symbols above and below the middle of the
alphabet, and the correlation of neighbouring symbols.

Ordinary words fail these tests. Strings are dismissed as ordinary under
false-discovery control (Benjamini-Hochberg) within bands of similar length, because
short strings give weak evidence; so at most a given share of those dismissed are
expected to be random after all. The rest are reported.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from logweave.session import read_table, stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Maximal runs of at least the length that counts, so shorter ones need no filter.
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
CODED = "[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

# What strings of an encoding match, and its symbols, from the smallest alphabet on. Where
# only one case occurs, symbols are compared in lower case. All others count as base64.
ALPHABETS = {"[0-9]+": digits, "[0-9a-f]+|[0-9A-F]+": digits + "abcdef",
             "[a-z2-7]+|[A-Z2-7]+": ascii_lowercase + "234567", "[a-z0-9]+|[A-Z0-9]+": ascii_lowercase + digits,
             "[A-Za-z0-9]+": ascii_uppercase + ascii_lowercase + digits}
BASE64 = ascii_uppercase + ascii_lowercase + digits + "+/"
MATCHES = 128  # whose places are added up together
STEPS_PER_BIT, MOST_BITS = 4, 100  # resolution and range of p-values, as negative powers of two


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there, even within loops."""
    return F.transform(F.array(value), use)[0]


def in_blocks(spans: Column) -> Column:
    """An array in blocks of ``MATCHES``; the last may be empty."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(spans) / MATCHES).cast("int")),
                       lambda i: F.slice(spans, i * MATCHES + 1, F.lit(MATCHES)))


def clear_of(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``; both by start. Blocks are first compared as a whole."""
    def clear(block: Column) -> Column:
        near = F.filter(others, lambda o: (o["start"] < F.element_at(block, -1)["end"]) & (F.get(block, 0)["start"] < o["end"]))
        return once(near, lambda near: F.filter(block, lambda s: ~F.exists(
            near, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))))

    return F.flatten(F.transform(F.filter(in_blocks(spans), lambda block: F.size(block) > 0), clear))


def found(pattern: str, text: str = "text") -> Column:
    """Leftmost non-overlapping matches with their places: array of (start, end, value), in characters.

    A match's place follows from the lengths of all gaps and matches before it. These are
    added up within blocks of matches and then over blocks, which keeps texts with very
    many matches cheap.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(matches, F.split(text, pattern, -1), lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("gap"), F.length(value).alias("length")))
    parts = F.filter(parts, lambda part: part["value"].isNotNull())  # a last gap has no match after it

    def within(block: Column) -> Column:
        """Length of a block, and its spans counted from its beginning."""
        empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
        return F.aggregate(block, F.struct(F.lit(0).alias("at"), empty.alias("spans")), lambda done, part: F.struct(
            (done["at"] + part["gap"] + part["length"]).alias("at"), F.concat(done["spans"], F.array(F.struct(
                (done["at"] + part["gap"]).alias("start"), (done["at"] + part["gap"] + part["length"]).alias("end"),
                part["value"].alias("value")))).alias("spans")))

    def shifted(done: Column, block: Column) -> Column:
        spans = F.transform(block["spans"], lambda span: F.struct(
            (span["start"] + done["at"]).alias("start"), (span["end"] + done["at"]).alias("end"), span["value"].alias("value")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(spans)).alias("blocks"))

    blocks = once(parts, lambda parts: F.transform(in_blocks(parts), within))
    none = F.array().cast("array<array<struct<start:int,end:int,value:string>>>")
    return F.flatten(F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none.alias("blocks")), shifted,
                                 lambda done: done["blocks"]))


def of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                 F.lit(kind).alias("kind")))


def tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by Page's logistic approximation."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def symbols(span: Column) -> Column:
    """A span with the smallest alphabet that fits it, and its symbols written in that alphabet."""
    value, alphabet = span["value"], F.lit(BASE64)
    for pattern, letters in reversed(ALPHABETS.items()):
        alphabet = F.when(value.rlike(f"^({pattern})$"), letters).otherwise(alphabet)
    one_case = value.rlike("^([a-z0-9]+|[A-Z0-9]+)$")
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), alphabet.alias("alphabet"),
                    F.when(one_case, F.lower(value)).otherwise(F.translate(value, "-_", "+/")).alias("value"))


def measures(span: Column) -> Column:
    """Symbol counts' sum of squares, and the symbols' places in the alphabet, centred."""
    value, alphabet = span["value"], span["alphabet"]
    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda total, symbol: total + F.pow(
        F.length(value) - F.length(F.replace(value, symbol, F.lit(""))), F.lit(2)))
    places = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c) - (F.length(alphabet) + 1) / 2)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), squares.alias("squares"),
                    places.alias("places"), F.length(value).cast("double").alias("n"),
                    F.length(alphabet).cast("double").alias("symbols"))


def sums(span: Column) -> Column:
    """What the runs test and the serial correlation need."""
    places = span["places"]
    pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1),
                       lambda a, b: F.struct((a * b).alias("product"), ((a > 0) != (b > 0)).alias("turn")))
    return F.struct(*(span[name].alias(name) for name in ("start", "end", "squares", "n", "symbols")),
                    F.aggregate(pairs, F.lit(0.0), lambda t, p: t + p["product"]).alias("products"),
                    F.size(F.filter(pairs, lambda p: p["turn"])).cast("double").alias("turns"))


def evidence(span: Column) -> Column:
    """A span with its length band and the bits of evidence that it is not random."""
    n, size = span["n"], span["symbols"]
    freedom = size - 1
    statistic = span["squares"] * size / n - n
    spread = 2 / (9 * freedom)
    uneven = (F.pow(F.greatest(statistic, F.lit(0.0)) / freedom, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)
    runs = F.abs(span["turns"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    variance = (size * size - 1) / 12  # of a symbol's place, if all are equally likely
    serial = F.abs(span["products"]) / (variance * F.sqrt(n - 1))
    p = F.least(F.lit(1.0), 3 * F.least(tail(uneven), 2 * tail(runs), 2 * tail(serial)))
    bits = F.least(F.floor(-F.log2(F.greatest(p, F.lit(2.0 ** -MOST_BITS))) * STEPS_PER_BIT), F.lit(
        MOST_BITS * STEPS_PER_BIT))
    return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                    F.least(F.floor(F.log2(n / 20) * 2), F.lit(12)).cast("int").alias("band"),
                    bits.cast("int").alias("bits"))


def dismissals(scanned: DataFrame, share: float) -> dict[int, int]:
    """For each length band, the evidence from which on strings are dismissed as ordinary."""
    counts = (scanned.select(F.explode("coded").alias("span")).groupBy("span.band", "span.bits").count())
    best_first = Window.partitionBy("band").orderBy(F.desc("bits"))
    rows = (counts.withColumn("so_far", F.sum("count").over(best_first))
            .withColumn("all", F.sum("count").over(Window.partitionBy("band")))
            .where(F.pow(F.lit(2.0), -F.col("bits") / STEPS_PER_BIT) <= share * F.col("so_far") / F.col("all"))
            .groupBy("band").agg(F.min("bits").alias("bits")).collect())  # one row per band, 13 at most
    return {r.band: r.bits for r in rows}


def scan_secrets(documents: DataFrame, share: float = 0.01) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, end, kind) by start, then kind.

    Places are in characters, the end exclusive. kind is a position in ``KINDS``.
    ``share`` is the expected share of random strings among those dismissed. A
    string that overlaps a known form is not reported again. Null and empty texts
    have no spans; rows that repeat an id each have a row.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assigned = F.filter(found(ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8)
    known = F.concat(of_kind(assigned, 0), of_kind(found(ACCESS), 1), of_kind(found(HEX), 2))
    coded = found(CODED)
    for step in (symbols, measures, sums, evidence):
        coded = F.transform(coded, step)
    scanned = stored(texts.select("doc_id", known.alias("known"), coded.alias("coded")), "secrets")
    limits = dismissals(scanned, share)
    least = F.lit(MOST_BITS * STEPS_PER_BIT + 1)
    limit = F.create_map(*(F.lit(x) for item in limits.items() for x in item)) if limits else None
    random = F.filter("coded", lambda s: s["bits"] < (F.coalesce(limit[s["band"]], least) if limits else least))
    random = once(random, lambda random: clear_of(random, F.col("known")))
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])
    return scanned.select("doc_id", F.array_sort(F.concat("known", of_kind(random, 3)), order).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document, with counts and a digest of those of a known form."""
    spans = scan_secrets(read_table(spark, folder, "documents"))
    number = [F.size(F.array_remove(F.col("spans.kind"), kind)) for kind in range(3)]
    number = [(F.size("spans") - others).cast("long") for others in number]
    return spans.select("doc_id", number[0].alias("n_assign"), number[1].alias("n_access"), number[2].alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
