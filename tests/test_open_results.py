"""Jobs whose answer is approximate or learned: tolerance, round trip and held-out checks."""

import json

from pyspark.sql import functions as F

from compare import data_dir
from helpers import at, log
from logweave.plans import changes, playback, votes

PINGS = ("ping_id long, user_id long, video_id long, position_s double, seq long, "
         "ts timestamp, received_at timestamp, device string")


def test_distinct_voters_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.colour: r.voters for r in votes.distinct_voters_approx(spark, folder).collect()}
    valid = votes.valid_votes(spark.read.parquet(f"{folder}/vote_log.parquet"))
    exact = {r.colour: r.n for r in valid.groupBy("colour").agg(F.countDistinct("user").alias("n")).collect()}
    assert set(got) == set(exact)
    for colour, n in exact.items():
        assert abs(got[colour] - n) <= 0.05 * n


def test_video_reach_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.video_id: r.viewers for r in playback.video_reach_approx(spark, folder).collect()}
    pings = spark.read.parquet(f"{folder}/playback_pings.parquet")
    exact = {r.video_id: r.n for r in pings.groupBy("video_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for video, n in exact.items():
        assert abs(got[video] - n) <= 0.05 * n


def test_published_ping_values_round_trip(spark):
    folder = data_dir("sf0.001")
    pings = spark.read.parquet(f"{folder}/playback_pings.parquet").dropDuplicates(["ping_id"])
    recs = playback.ping_records(pings)
    schema = pings.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    back = recs.select("key", F.from_json("value", schema).alias("v")).select("key", "v.*").collect()
    source = {r.ping_id: r for r in pings.collect()}
    assert len(back) == len(source)
    for r in back:
        assert r.key == str(r.user_id)
        assert tuple(r)[1:] == tuple(source[r.ping_id])
    first = json.loads(recs.first().value)
    assert list(first) == playback.PING_FIELDS


def test_merged_document_schema(spark):
    df = log(spark, ['{"a":1,"m":{"x":"y"}}', '{"a":"s","b":[1]}', "[1]"])
    docs = changes.accepted_documents(df)
    merged = docs.agg(F.call_function("schema_of_variant_agg",
                                      F.call_function("parse_json", F.col("source")))).first()[0]
    assert merged == "OBJECT<a: VARIANT, b: ARRAY<BIGINT>, m: OBJECT<x: STRING>>"


def test_learned_recommendations_find_held_out_videos(spark):
    # two audiences with their own videos; one view per user is held out
    rows_in, held = [], {}
    pid = 0
    for user in range(60):
        group = user % 2
        videos = [group * 100 + v for v in range(10)]
        keep = [v for v in videos if v != videos[user % 10]]
        held[user] = videos[user % 10]
        for v in keep:
            for _ in range(3):
                rows_in.append((pid, user, v, 1.0, pid, at(pid), at(pid), "tv"))
                pid += 1
    pings = spark.createDataFrame(rows_in, PINGS)
    recs = playback.learned_recommendations(pings, k=3).collect()
    assert recs and all(1 <= r.rank <= 3 for r in recs)
    # the only unseen video of a user's own audience is the held-out one: it should rank first
    firsts = {r.user_id: r.video_id for r in recs if r.rank == 1}
    hits = sum(1 for u, v in firsts.items() if v == held[u])
    assert hits / len(held) >= 0.8
