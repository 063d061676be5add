"""Each job with a SQL statement beside it returns the same rows as DuckDB does."""

import pytest

from compare import data_dir, diff, duckdb_rows, spark_rows
from logweave.plans import (changes, logs, migration, playback, answer_sql, answer_sql_names, records,
                            snapshots, social, taxi, votes, words)

MODULES = [votes, words, records, snapshots, migration, logs, changes, playback, taxi, social]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", answer_sql_names())
def test_job_equals_sql(spark, name):
    folder = data_dir("sf0.01")
    got = spark_rows(job(name)(spark, folder))
    _, expect = duckdb_rows(folder, answer_sql(name))
    assert not diff(got, expect)


@pytest.mark.parametrize("name", answer_sql_names())
def test_job_equals_sql_on_odd_rows(spark, name):
    import os
    folder = os.path.join(data_dir("sf0.01"), "..", "odd")
    got = spark_rows(job(name)(spark, folder))
    _, expect = duckdb_rows(folder, answer_sql(name))
    assert not diff(got, expect)
