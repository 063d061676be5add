"""Playback, taxi and social jobs against brute-force computations on small inputs."""

import itertools
import json
import random

from pyspark.sql import functions as F

from helpers import at, rows
from logweave.plans import playback, social, taxi

PINGS = ("ping_id long, user_id long, video_id long, position_s double, seq long, "
         "ts timestamp, received_at timestamp, device string")


def _pings(spark, n=300, seed=5):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        user = rnd.randrange(25)
        video = 1 if rnd.random() < 0.3 else rnd.randrange(2, 15)
        pos_s = None if rnd.random() < 0.05 else float(rnd.randrange(1000))
        data.append((i, user, video, pos_s, rnd.randrange(50), at(i), at(i + rnd.randrange(100)),
                     rnd.choice(["tv", None])))
    data.append(data[3])  # a ping delivered twice
    return data, spark.createDataFrame(data, PINGS)


def _brute_recommend(data, k=3):
    seen = {}
    for _, u, v, *_ in data:
        seen.setdefault(u, set()).add(v)
    viewers = {}
    for u, vs in seen.items():
        for v in vs:
            viewers.setdefault(v, set()).add(u)
    videos = sorted(viewers)
    co = {(a, b): len(viewers[a] & viewers[b]) for a in videos for b in videos if a != b}
    out = []
    for u, vs in seen.items():
        scores = {c: sum(co[(v, c)] for v in vs) for c in videos if c not in vs}
        ranked = sorted(((-s, c) for c, s in scores.items() if s > 0))[:k]
        out += [(u, r + 1, c, -s) for r, (s, c) in enumerate(ranked)]
    return sorted(out)


def test_recommend_matches_brute_force(spark):
    data, df = _pings(spark)
    assert rows(playback.recommendations(df), "user_id", "rank", "video_id", "score") == \
        _brute_recommend(data)


def test_long_histories_are_chunked_without_changing_counts(spark):
    from logweave.operators.coview import coview_counts
    data, df = _pings(spark)
    views = playback.viewed(df)
    assert rows(coview_counts(views, chunk=2), "a", "b", "coview") == \
        rows(coview_counts(views), "a", "b", "coview")


def test_resume_points_use_latest_seq(spark):
    data, df = _pings(spark)
    best = {}
    for pid, u, v, p, seq, ts, *_ in data:
        if p is None:
            continue
        if (u, v) not in best or (seq, pid) > best[(u, v)][0]:
            best[(u, v)] = ((seq, pid), p)
    expect = sorted((u, v, p) for (u, v), (_, p) in best.items())
    assert rows(playback.resume_points(df), "user_id", "video_id", "position_s") == expect


def test_components_match_brute_force(spark):
    edges = [(1, 2), (2, 3), (5, 6), (7, 7), (9, 8), (3, 4)]
    df = spark.createDataFrame(edges, "src long, dst long")
    from logweave.operators.graph import connected_components
    got = dict(rows(connected_components(df), "vertex", "component"))
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8}


def test_ping_records_laws(spark):
    data, df = _pings(spark)
    recs = playback.ping_records(df, partitions=4).collect()
    assert len(recs) == len({d[0] for d in data})
    by_key = {}
    for r in recs:
        assert by_key.setdefault(r.key, r.partition) == r.partition
    by_part = {}
    for r in recs:
        by_part.setdefault(r.partition, []).append(r.offset)
    for offsets in by_part.values():
        assert sorted(offsets) == list(range(len(offsets)))
    source = {d[0]: d for d in data}
    for key, items in itertools.groupby(sorted(recs, key=lambda r: (r.key, r.offset)),
                                        key=lambda r: r.key):
        items = list(items)
        order = [(source[r.ping_id][6], r.ping_id) for r in items]
        assert order == sorted(order)
    value = json.loads(recs[0].value)
    assert list(value) == ["ping_id", "user_id", "video_id", "position_s", "seq", "ts",
                           "received_at", "device"]
    assert value["ts"].endswith("Z") and len(value["ts"].split(".")[1]) == 7


def test_reach_estimate_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("video_id"), F.col("id").alias("user_id"))
    for r in df.groupBy("video_id").agg(F.approx_count_distinct("user_id", 0.01).alias("n")).collect():
        assert abs(r.n - 20000 / 3) / (20000 / 3) < 0.05


def test_quotes_match_brute_force(spark):
    rnd = random.Random(9)
    taxis = [(i, rnd.randrange(6), at(rnd.randrange(0, 9000)), rnd.randrange(0, 12000),
              rnd.randrange(0, 12000), "free") for i in range(300)]
    taxis.append((999, 1, at(10), None, None, None))
    riders = [(i, rnd.randrange(40), at(rnd.randrange(0, 9000)), rnd.randrange(0, 12000),
               rnd.randrange(0, 12000)) for i in range(120)]
    tdf = spark.createDataFrame(taxis, "ping_id long, taxi_id long, ts timestamp, x long, y long, status string")
    rdf = spark.createDataFrame(riders, "ping_id long, rider_id long, ts timestamp, x long, y long")
    expect = []
    for pid, rid, ts, x, y in riders:
        cands = [(abs(x - tx) + abs(y - ty), tid) for _, tid, tts, tx, ty, _ in taxis
                 if tx is not None and ts.timestamp() - 3600 <= tts.timestamp() <= ts.timestamp()
                 and abs(x - tx) + abs(y - ty) <= 3000]
        if cands:
            d, tid = min(cands)
            expect.append((pid, rid, tid, d, 300 + d * 150 // 1000))
    got = rows(taxi.nearest_quotes(taxi.candidates(rdf, tdf)),
               "rider_ping_id", "rider_id", "taxi_id", "distance_m", "cents")
    assert got == sorted(expect)


def test_post_totals_and_trending(spark):
    posts = spark.createDataFrame([(1, 10, at(0), "p"), (2, 11, at(90000), None)],
                                  "post_id long, user_id long, ts timestamp, body string")
    comments = spark.createDataFrame([(1, 1, 12, at(-500), "c"), (1, 1, 12, at(-500), "c"),
                                      (2, 3, 12, at(5), "orphan")],
                                     "comment_id long, post_id long, user_id long, ts timestamp, body string")
    likes = spark.createDataFrame([(1, 1, 20, at(10)), (2, 1, 20, at(20)), (3, 2, 21, at(90001))],
                                  "like_id long, post_id long, user_id long, ts timestamp")
    items = social.activity(posts, comments, likes)
    assert rows(social.totals(items), "post_id", "likes", "comments") == [(1, 2, 1), (2, 1, 0)]
    top = social.top_per_window(social.windowed_activity(items, posts))
    got = rows(top, "window_start", "rank", "post_id", "activity")
    day = at(0).replace(hour=0)
    import datetime as dt
    assert got == [(day - dt.timedelta(days=1), 1, 1, 4), (day, 1, 1, 4), (day, 2, 2, 2),
                   (day + dt.timedelta(days=1), 1, 2, 2)]


def test_components_on_a_long_chain(spark):
    from logweave.operators.graph import connected_components
    import random
    ids = list(range(100, 112))
    random.Random(2).shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)] + [(1, 2)]
    got = dict(rows(connected_components(spark.createDataFrame(edges, "src long, dst long")),
                    "vertex", "component"))
    assert got == {**{v: 100 for v in ids}, 1: 1, 2: 1}


def test_published_pings_continue_offsets_and_repeat_nothing(spark, workdir):
    _, df = _pings(spark)
    path, all_receipts = f"{workdir}/topic", {}
    for part in ("ping_id < 150", "ping_id >= 150", "ping_id < 150"):
        for r in playback.publish_pings(df.where(part), path, partitions=4).collect():
            place = (r.partition, r.offset)
            assert all_receipts.setdefault(r.ping_id, place) == place
    assert len(set(all_receipts.values())) == len(all_receipts) == 300
    assert spark.read.parquet(path).count() == 300


def test_published_recommendations_get_positions(spark, workdir):
    recs = spark.createDataFrame([(1, 1, 9, 5), (1, 2, 8, 4), (2, 1, 9, 3)],
                                 "user_id long, rank int, video_id long, score long")
    receipts = [playback.publish_recommendations(recs, f"{workdir}/topic", partitions=2).collect() for _ in range(2)]
    places = [(r.partition, r.offset) for part in receipts for r in part]
    assert len(places) == len(set(places)) == 6
    assert json.loads(receipts[0][0].value).keys() == {"user_id", "rank", "video_id", "score"}


def test_a_pause_longer_than_the_gap_starts_a_session(spark):
    half_hour = 1800
    times = [0, half_hour, 2 * half_hour + 0.000001, 2 * half_hour + 1]
    pings = spark.createDataFrame([(i, 1, 2, at(t), float("nan") if i == 3 else float(i)) for i, t in enumerate(times)] * 2,
                                  "ping_id long, user_id long, video_id long, ts timestamp, position_s double")
    got = rows(playback.sessions(pings), "started_at", "ended_at", "pings", "furthest_s")
    assert got == [(at(0), at(half_hour), 2, 1.0), (at(times[2]), at(times[3]), 2, 2.0)]
