from pyspark.sql import functions as F

from helpers import at, log, rows
from logweave.functions.text import split_keep_inner
from logweave.plans import words


def test_word_edge_cases(spark):
    df = log(spark, ["Red fox", "red  FOX ", " fox", "", "   ", "fox,\tred", None])
    counts = words.count_words(words.tokens(df))
    assert rows(counts, "word", "count") == [("", 3), ("fox", 3), ("fox,\tred", 1), ("red", 2)]


def test_split_matches_jvm_string_split(spark):
    cases = {"a,,b,,": ["a", "", "b"], "": [""], ",,,": [], ",a": ["", "a"], "a": ["a"],
             "a,b": ["a", "b"], ",": []}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.s for r in df.select("v", split_keep_inner(F.col("v"), ",").alias("s")).collect()}
    assert got == cases


def test_lower_casing_is_full_and_final_sigma(spark):
    df = log(spark, ["ΟΔΟΣ ΣΑΣ", "İstanbul"])
    got = rows(words.tokens(df), "offset", "pos", "word")
    assert got == [(0, 0, "οδος"), (0, 1, "σας"), (1, 0, "i̇stanbul")]


def test_history_counts_run_in_log_order(spark):
    df = log(spark, ["a b a", "b", "a"], times=[at(3), at(1), at(2)])
    hist = words.word_history(words.tokens(df, keep=("partition", "offset", "timestamp")))
    assert rows(hist, "offset", "pos", "word", "count") == [
        (0, 0, "a", 2), (0, 1, "b", 2), (0, 2, "a", 3), (1, 0, "b", 1), (2, 0, "a", 1)]


def test_tokens_rejoin_to_trimmed_line(spark):
    lines = ["Hello  World ", " x", "a\tb c", ""]
    df = log(spark, lines)
    toks = words.tokens(df).groupBy("offset").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))),
                                 lambda s: s["word"]), " ").alias("j"))
    got = dict(rows(toks, "offset", "j"))
    for i, line in enumerate(lines):
        assert got[i] == line.lower().rstrip(" ")



def test_history_same_at_any_bucket_granularity(spark):
    df = log(spark, ["a b a", "b", "a", "a a"], times=[at(3), at(3700), at(2), at(90000)])
    toks = words.tokens(df, keep=("partition", "offset", "timestamp"))
    cols = ("offset", "pos", "word", "count")
    assert rows(words.word_history(toks, "minute"), *cols) == rows(words.word_history(toks, "day"), *cols)


def test_hot_words_get_finer_slices_with_the_same_counts(spark):
    df = log(spark, ["a a b", "a", "b a", "c"], times=[at(3), at(3700), at(61), at(90000)])
    toks = words.tokens(df, keep=("partition", "offset", "timestamp"))
    cols = ("offset", "pos", "word", "count")
    plain = rows(words.word_history(toks, granularity="hour"), *cols)
    assert rows(words.word_history(toks), *cols) == plain
    assert rows(words.word_history(toks, granularity="day"), *cols) == plain
