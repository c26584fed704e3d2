

from clickweave.functions import profiles as pf
from clickweave.operators import profiles


def _entries(spark, text, model="channel_model"):
    df = spark.createDataFrame([(text,)], "p string")
    return [tuple(e) for e in df.select(pf.profile_entries("p", model)).first()[0]]


def test_profile_entries_parsing(spark):
    assert _entries(spark, '{"channel_model":[{"id":3.0,"weight":0.5},{"id":3.7,"weight":1}]}') == [(3, 0.5), (3, 1.0)]
    assert _entries(spark, '{"channel_model":[{"id":3,"weight":"0.5"}]}') == []
    assert _entries(spark, '{"channel_model":[{"id":3}]}') == []
    assert _entries(spark, '{"tag_model":[{"id":3,"weight":0.5}]}') == []
    assert _entries(spark, '{"channel_model":[{"id":3,"weight":0.5}]') == []
    # Made-up truncated profile: the first list is complete, but the text is not valid JSON.
    assert _entries(spark, '{"channel_model":[{"id":3,"weight":0.5}],"tag_model":[{"id"') == []
    assert _entries(spark, None) == []
    assert _entries(spark, '{"channel_model":[{"id":3,"weight":0.5},{"id":3,"weight":0.7}]}') == [(3, 0.5), (3, 0.7)]


def test_interest_table_last_duplicate_wins(spark):
    df = spark.createDataFrame([(1, '{"channel_model":[{"id":2,"weight":0.1},{"id":2,"weight":0.4},'
                                   '{"id":9,"weight":0.3},{"id":0,"weight":0.2}]}')], "user_id long, profile string")
    w = profiles.interest_table(df, width=4).first()["weights"]
    assert w == [0.2, 0.0, 0.4, 0.0]


def test_multi_hot_unknown_modes(spark):
    df = spark.createDataFrame([('{"channel_model":[{"id":1,"weight":0.5},{"id":9,"weight":0.2},'
                                 '{"id":2,"weight":0.3}]}',)], "p string")
    vocab = {1: 0, 2: 1}
    e = pf.profile_entries("p", "channel_model")
    row = df.select(profiles.multi_hot(e, vocab, "skip"), profiles.multi_hot(e, vocab, "stop"),
                    profiles.multi_hot(e, vocab, "empty")).first()
    assert [tuple(x) for x in row[0]] == [(0, 0.5), (1, 0.3)]
    assert [tuple(x) for x in row[1]] == [(0, 0.5)]
    assert row[2] == []


def test_multi_hot_repeats_and_zero_weights(spark):
    df = spark.createDataFrame([('{"channel_model":[{"id":2,"weight":0.3},{"id":1,"weight":0.0},'
                                 '{"id":2,"weight":0.6}]}',), ('{"channel_model":[]}',)], "p string")
    got = df.select(profiles.multi_hot(pf.profile_entries("p", "channel_model"), {1: 0, 2: 1})).collect()
    assert [tuple(x) for x in got[0][0]] == [(1, 0.6)]
    assert got[1][0] == []


def test_latest_profile_ties(spark):
    df = spark.createDataFrame([(20240314, 1, "b"), (20240315, 1, "a"), (20240315, 1, "c"), (20240316, 1, "z"),
                                (20240315, 2, None), (20240313, 2, "x")], "day long, user_id long, profile string")
    got = sorted(tuple(r) for r in profiles.latest_profile(df, 20240315).collect())
    assert got == [(20240313, 2, "x"), (20240315, 1, "c")]


def test_users_with_any_interest(spark):
    # Made-up profiles; the last one is deliberately not JSON.
    df = spark.createDataFrame([(1, '{"channel_model":[{"id":5,"weight":0.2}]}'),
                                (2, '{"channel_model":[{"id":5,"weight":0.0}]}'),
                                (3, '{"channel_model":[{"id":6,"weight":0.9}]}'),
                                (4, "not json")], "user_id long, profile string")
    got = sorted(r[0] for r in profiles.users_with_any_interest(df, [5]).collect())
    assert got == [1]


def test_tag_affinity_keeps_zero_users(spark):
    df = spark.createDataFrame([(1, '{"tag_model":[{"id":7,"weight":0.1},{"id":7,"weight":0.2},{"id":8,"weight":1}]}'),
                                (2, '{"tag_model":[]}')], "user_id long, profile string")
    tags = spark.createDataFrame([(7,), (7,)], "tag_id long")
    got = sorted(tuple(r) for r in profiles.tag_affinity_count(df, tags).collect())
    assert got == [(1, 2), (2, 0)]
