"""Quotes in a busy town. All pings are made up."""

import random

from helpers import at, rows
from logweave.plans import taxi


def town(spark, taxis, riders):
    random.seed(4)
    place = lambda: (random.randrange(-1500, 1500), random.randrange(3000))
    seen = [(i, i % 40, at(random.randrange(7000)), *place(), "free") for i in range(taxis)]
    asked = [(i, i, at(random.randrange(9000)), *place()) for i in range(riders)] + [(riders, 1, at(5), None, None)]
    return (spark.createDataFrame(seen, "ping_id long, taxi_id long, ts timestamp, x long, y long, status string"),
            spark.createDataFrame(asked, "ping_id long, rider_id long, ts timestamp, x long, y long"))


def test_crowded_town_is_searched_nearby_first(spark):
    taxis, riders = town(spark, 900, 80)
    distances = taxi.search_distances(taxis)
    assert distances[0] < 1000 and distances[-1] == taxi.RADIUS_M
    nearby = taxi.candidates(riders, taxis, distances[0]).count()
    assert nearby < taxi.candidates(riders, taxis).count() / 4
    assert rows(taxi.quotes(riders, taxis), *taxi.QUOTE_COLUMNS) == \
        rows(taxi.nearest_quotes(taxi.candidates(riders, taxis)), *taxi.QUOTE_COLUMNS)
