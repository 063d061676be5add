from pyspark.sql import functions as F

from helpers import at, log, rows
from logweave.operators.tables import decode_long, encode_long
from logweave.plans import votes


def test_four_votes_end_with_blue_at_zero(spark):
    df = log(spark, ["stephane,blue", "john,green", "stephane,red", "alice,red"])
    counts = votes.colour_counts(votes.valid_votes(df))
    assert rows(counts, "colour", "count") == [("blue", 0), ("green", 1), ("red", 2)]


def test_four_votes_history_trace(spark):
    df = log(spark, ["stephane,blue", "john,green", "stephane,red", "alice,red"])
    trace = votes.vote_history(votes.valid_votes(df))
    assert rows(trace, "offset", "step", "colour", "count") == [
        (0, 1, "blue", 1), (1, 1, "green", 1), (2, 0, "blue", 0), (2, 1, "red", 1),
        (3, 1, "red", 2)]


def test_vote_edge_cases(spark):
    values = ["Ann,RED", "ann,blue", "ann,yellow", "bo, red", "cy,green,x", ",blue",
              "nocomma", "di,,red", "cy,red", "ed,", ",", None]
    df = log(spark, values)
    valid = votes.valid_votes(df)
    assert rows(votes.colour_counts(valid), "colour", "count") == [
        ("blue", 2), ("green", 0), ("red", 2)]
    current = votes.user_colours(valid)
    assert rows(current, "user", "colour") == [("", "blue"), ("Ann", "red"), ("ann", "blue"),
                                               ("cy", "red")]
    reasons = dict(rows(votes.vote_fields(df).where("reason is not null"), "offset", "reason"))
    assert reasons == {2: "unknown_colour", 3: "unknown_colour", 6: "no_comma",
                       7: "missing_colour", 9: "missing_colour", 10: "missing_colour",
                       11: "null_value"}


def test_invalid_vote_keeps_earlier_valid_vote(spark):
    df = log(spark, ["ann,blue", "ann,purple", "ann,"])
    assert rows(votes.user_colours(votes.valid_votes(df)), "user", "colour") == [("ann", "blue")]


def test_latest_is_by_log_order_not_arrival(spark):
    df = log(spark, ["ann,blue", "ann,red"], times=[at(10), at(5)])
    assert rows(votes.user_colours(votes.valid_votes(df)), "user", "colour") == [("ann", "blue")]



def test_count_encoding_round_trip(spark):
    df = spark.createDataFrame([(0,), (1,), (290,), (-1,), (2 ** 40,)], "n long")
    out = df.select("n", encode_long(F.col("n")).alias("b"))
    for r in out.collect():
        assert len(r.b) == 8
        assert int.from_bytes(r.b, "big", signed=True) == r.n
    back = out.select("n", decode_long(F.col("b")).alias("m")).collect()
    assert all(r.n == r.m for r in back)


def test_user_colour_records_keep_users_together_in_log_order(spark, workdir):
    import os
    from helpers import write_table
    values = ["ann,red", "bo,blue", "ann,green", "Ann,red", "x,purple", "bo,red"]
    df = log(spark, values, times=[at(t) for t in (5, 1, 9, 2, 3, 7)])
    folder = f"{workdir}/tables"
    write_table(df, folder, "vote_log")
    got = votes.user_colour_records(spark, folder, partitions=3).collect()
    assert sorted((r.key, r.value) for r in got) == sorted(
        [("ann", "red"), ("bo", "blue"), ("ann", "green"), ("Ann", "red"), ("bo", "red")])
    by_key = {}
    for r in got:
        assert by_key.setdefault(r.key, r.partition) == r.partition
    parts = {}
    for r in got:
        parts.setdefault(r.partition, []).append(r.offset)
    assert all(sorted(o) == list(range(len(o))) for o in parts.values())
    ann = sorted((r.offset, r.value) for r in got if r.key == "ann")
    assert [v for _, v in ann] == ["red", "green"]
