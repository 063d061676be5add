"""Laws of the jobs on generated logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import at, log, rows
from logweave.operators.tables import compact
from logweave.plans import changes, records, votes, words

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

users = st.sampled_from(["ann", "Ann", "", "bo", "ünï", "x" * 40])
colours = st.sampled_from(["red", "GREEN", "Blue", "yellow", " red", "", "red,x"])
vote_text = st.one_of(st.none(), st.builds(lambda u, c: f"{u},{c}", users, colours),
                      st.sampled_from(["nocomma", ",", "ed,", ""]))


@SETTINGS
@given(st.lists(st.tuples(vote_text, st.integers(0, 50)), min_size=1, max_size=30))
def test_colour_counts_laws(spark, items):
    df = log(spark, [v for v, _ in items], times=[at(t) for _, t in items])
    valid = votes.valid_votes(df)
    counts = dict(rows(votes.colour_counts(valid), "colour", "count"))
    assert all(n >= 0 for n in counts.values())
    voters = {r.user for r in valid.collect()}
    assert sum(counts.values()) == len(voters)
    history = votes.vote_history(valid).collect()
    assert all(r["count"] >= 0 for r in history)
    last = {}
    trace = votes.vote_history(valid)
    ordered = (trace.join(df.select("offset", "timestamp"), "offset")
               .orderBy("timestamp", "partition", "offset", "step").collect())
    for r in ordered:
        last[r.colour] = r["count"]
    assert {c: n for c, n in last.items()} == counts


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "A", "a ", "acct-000000"]))
values = st.one_of(st.none(), st.sampled_from(["", "v1", "plan=gold;limit=1", "x" * 30]))


@SETTINGS
@given(st.lists(st.tuples(keys, values, st.integers(0, 20)), min_size=1, max_size=25))
def test_compaction_keeps_the_table(spark, items):
    df = log(spark, [v for _, v, _ in items], keys=[k for k, _, _ in items],
             times=[at(t) for _, _, t in items])
    once = compact(df)
    assert rows(compact(once), "key", "offset") == rows(once, "key", "offset")
    # in one partition, offset order decides; compaction must not change the latest table
    in_offset_order = log(spark, [v for _, v, _ in items], keys=[k for k, _, _ in items])
    assert rows(records.latest_values(compact(in_offset_order)), "key", "value") == \
        rows(records.latest_values(in_offset_order), "key", "value")


text = st.text(alphabet=st.sampled_from(list("ab AΣσİ\t\n,.")), max_size=12)
ascii_text = st.text(alphabet=st.sampled_from(list("abcXYZ ,.")), max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), text), min_size=1, max_size=10))
def test_word_counts_sum_to_tokens(spark, lines):
    df = log(spark, lines)
    toks = words.tokens(df)
    counts = words.count_words(toks).collect()
    assert all(r["count"] > 0 for r in counts)
    assert sum(r["count"] for r in counts) == toks.count()


@SETTINGS
@given(st.lists(ascii_text, min_size=1, max_size=8))
def test_case_does_not_change_words(spark, lines):
    upper = words.count_words(words.tokens(log(spark, [s.upper() for s in lines])))
    lower = words.count_words(words.tokens(log(spark, [s.lower() for s in lines])))
    assert rows(upper, "word", "count") == rows(lower, "word", "count")


docs = st.one_of(st.none(), st.sampled_from(['{"a":1}', '{"a":1,"a":2}', "[1]", "{", "", '{"b":{"c":[1,{"d":2}]}}',
                                             ' {"z":"y"} ', '{"a":1} 2']))


@SETTINGS
@given(st.lists(docs, min_size=1, max_size=15))
def test_indexing_splits_records_and_is_idempotent(spark, values_in):
    df = log(spark, values_in)
    accepted = changes.accepted_documents(df)
    rejected = changes.rejected_records(df)
    assert accepted.count() + rejected.count() == len(values_in)
    from logweave.sources.topics import distinct_records
    twice = changes.accepted_documents(distinct_records(df.unionByName(df)))
    assert rows(twice, "id", "source") == rows(accepted, "id", "source")
