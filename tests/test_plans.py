"""Physical plans keep work in the JVM, avoid pair products, and prune scans."""

import pytest

from compare import data_dir
from logweave.plans import changes, logs, playback, records, social, taxi, votes, words


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [votes.colour_vote_count, votes.colour_vote_history, words.word_count,
              words.word_count_history, records.latest_records, records.record_changes,
              logs.partition_summary, logs.consumer_lag, changes.feed_index,
              changes.archive_change_log, playback.recommend, taxi.estimate_cost,
              social.post_totals, social.trending]


@pytest.mark.parametrize("fn", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_and_no_pair_products(spark, fn):
    text = plan(fn(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_only_rejects_reach_python(spark):
    text = plan(changes.document_rejects(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" in text
    # the Python classifier sits above the JVM filter that keeps only failing records
    assert text.index("ArrowEvalPython") < text.index("Filter")


def test_scan_reads_only_needed_columns(spark):
    text = plan(records.record_count_by_key(spark, data_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "timestamp" not in scan.split("ReadSchema")[1]
    assert "IsNotNull(key)" in scan and "IsNotNull(value)" in scan


def test_hot_key_windows_are_bucketed(spark):
    text = plan(votes.colour_vote_history(spark, data_dir("sf0.001")))
    windows = [line for line in text.splitlines() if "Window [" in line and "colour" in line]
    assert windows and all("_hour" in line for line in windows)


@pytest.mark.parametrize("fn,key", [(words.word_count, "word"), (records.latest_records, "key"),
                                    (records.record_count_by_key, "key"),
                                    (votes.current_user_colours, "user"),
                                    (social.post_totals, "post_id"),
                                    (playback.resume_positions, "user_id")],
                         ids=lambda v: getattr(v, "__name__", v))
def test_grouping_is_combined_before_its_shuffle(spark, fn, key):
    lines = plan(fn(spark, data_dir("sf0.001"))).splitlines()
    shuffles = [i for i, l in enumerate(lines) if f"Exchange hashpartitioning({key}#" in l]
    assert shuffles
    for i in shuffles:
        below = "\n".join(lines[i + 1:i + 4])
        assert "partial_" in below


@pytest.mark.parametrize("fn", [playback.recommend, social.trending], ids=lambda f: f.__name__)
def test_top_k_is_limited_before_its_shuffle(spark, fn):
    text = plan(fn(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_coview_pairs_are_combined_in_the_join_stage(spark):
    from logweave.operators.coview import coview_counts
    views = playback.viewed(spark.read.parquet(f"{data_dir('sf0.001')}/playback_pings.parquet"))
    lines = plan(coview_counts(views)).splitlines()
    joins = [i for i, l in enumerate(lines) if "Join [user_id" in l and "_chunk" in l]
    assert joins
    above = []
    for line in reversed(lines[:joins[0]]):
        if "Exchange" in line:
            break
        above.append(line)
    assert any("partial_count" in line for line in above)
