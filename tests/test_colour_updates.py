"""Published changes of the colour count, against a count kept vote by vote. Votes are made up."""

import datetime as dt
import random
from collections import Counter

from helpers import at, rows
from logweave.sources.topics import ENVELOPE
from logweave.streaming import colour_updates
from logweave.streaming.runner import day_stream, stage_days

START = dt.datetime(2025, 3, 3)


def votes_of_days(count, days):
    random.seed(5)
    people = ["ann", "Ann", "bo", "cy", "", "zoë", "busy", "busy", "busy"]
    values = [f"{random.choice(people)},{random.choice(['red', 'GREEN', 'blue', 'pink', ' red'])}" for _ in range(count)]
    times = [START + dt.timedelta(days=random.choice(days), seconds=random.randrange(86_400)) for _ in values]
    votes = [(None, value, "t", i % 3, i, time) for i, (value, time) in enumerate(zip(values, times))]
    votes += [(None, None, "t", 0, count, times[0]), (None, "solo,red", "t", 0, count + 1, START + dt.timedelta(hours=1)),
              (None, "solo,blue", "t", 0, count + 2, START + dt.timedelta(hours=2))]
    return votes + random.sample(votes, 10)  # archived copies


def updates_vote_by_vote(votes):
    held, published, out = {}, {}, []
    for day in sorted({v[5].date() for v in votes}):
        named = set()
        for vote in sorted({v for v in votes if v[5].date() == day}, key=lambda v: (v[5], v[3], v[4])):
            user, _, colour = (vote[1] or "").partition(",")
            if colour.lower() in ("red", "green", "blue"):
                held[user] = colour.lower()
                named.add(colour.lower())
        counts = Counter(held.values())
        for colour in named | published.keys():
            if published.get(colour) != counts[colour]:
                published[colour] = counts[colour]
                out.append((day, colour, counts[colour]))
    return sorted(out)


def test_every_change_is_published_once_across_stops(spark, workdir):
    votes = votes_of_days(60, days=[0, 1, 2, 5])
    days = stage_days(spark.createDataFrame(votes, ENVELOPE), f"{workdir}/days")
    assert days == ["2025-03-03", "2025-03-04", "2025-03-05", "2025-03-08"]
    for part in (days[:1], days[1:], days[3:]):  # one day, a backlog, and nothing new
        colour_updates.start_colour_updates(day_stream(spark, f"{workdir}/days", part), f"{workdir}/out")
    updates = colour_updates.read_colour_updates(spark, f"{workdir}/out")
    assert rows(updates, "day", "colour", "count") == updates_vote_by_vote(votes)
    topic = spark.read.parquet(f"{workdir}/out/user-colours")
    assert topic.count() == topic.select("partition", "offset").distinct().count()
    assert topic.groupBy("key").agg({"partition": "max"}).count() == topic.select("key", "partition").distinct().count()


def test_colour_changes_need_no_python_call_per_user(spark):
    votes = spark.createDataFrame([("ann", "red", at(0), 0, 0), ("ann", "blue", at(9), 0, 1), ("ann", "green", at(90_000), 0, 2)],
                                  "key string, value string, timestamp timestamp, source_partition int, source_offset long")
    held = spark.createDataFrame([("ann", (1, 0, 0, "green"))], "user string, vote struct<t: long, p: int, o: long, colour: string>")
    daily = colour_updates.daily_votes(votes, held)
    assert rows(daily.select("vote.colour", "before"), "colour", "before") == [("blue", "green"), ("green", "blue")]
    assert "Python" not in daily._jdf.queryExecution().toString() and "Pandas" not in daily._jdf.queryExecution().toString()
