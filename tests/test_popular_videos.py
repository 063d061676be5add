"""Recommendations around a video that all viewers share. All views are made up."""

import random
from itertools import combinations

from helpers import rows
from logweave.operators.coview import coview_counts, top_k, two_hop_scores


def best_by_hand(seen, k):
    together = {}
    for videos in seen.values():
        for a, b in combinations(videos, 2):
            together[a, b] = together[b, a] = together.get((a, b), 0) + 1
    out = []
    for user, videos in seen.items():
        scores = {}
        for (a, b), n in together.items():
            if a in videos and b not in videos:
                scores[b] = scores.get(b, 0) + n
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k]
        out += [(user, rank, video, score) for rank, (video, score) in enumerate(best, 1)]
    return sorted(out)


def test_a_popular_video_does_not_pair_its_viewers_with_all_videos(spark):
    random.seed(3)
    seen = {u: {0, *random.sample(range(1, 6), 2), *random.sample(range(6, 80), 3)} for u in range(60)}
    views = spark.createDataFrame([(u, v) for u, videos in seen.items() for v in videos], "user_id long, video_id long")
    counts = coview_counts(views).persist()
    for depth in (1, 8):  # lists too short at first are taken again longer
        scores = two_hop_scores(views, counts, 2, depth=depth)
        assert rows(top_k(scores, 2), "user_id", "rank", "video_id", "score") == best_by_hand(seen, 2)
    assert scores.count() < 60 * 20  # of over 70 unseen videos for each viewer
