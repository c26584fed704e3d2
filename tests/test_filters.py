import math

from clickweave.operators import filters


def test_project_casts_renames_and_adds_constants(spark):
    df = spark.createDataFrame([("1", "x"), ("bad", "y")], "a string, b string")
    out = filters.project(df, {"n": "a", "b": "b"}, casts={"n": "int"}, constants={"day": 20240315}).collect()
    assert [tuple(r) for r in out] == [(1, "x", 20240315), (None, "y", 20240315)]


def test_filter_codes_and_checks(spark):
    df = spark.createDataFrame([("0X8A02", 1.0, 0.0), ("0X8A03", None, 2.0), ("0X8A01", -1.0, float("nan"))],
                               "action string, a double, b double")
    assert [r.action for r in filters.filter_codes(df, "action", ["0X8A01", "0X8A02"]).collect()] == ["0X8A02", "0X8A01"]
    assert [r.action for r in filters.require_complete(df, ["a", "b"]).collect()] == ["0X8A02", "0X8A01"]
    assert [r.action for r in filters.require_non_negative(df, ["a", "b"]).collect()] == ["0X8A02"]
    assert sorted(r.action for r in filters.any_positive(df, ["a", "b"]).collect()) == ["0X8A01", "0X8A02", "0X8A03"]
    filled = filters.fill_defaults(df, {"a": 0.0}).collect()
    assert filled[1].a == 0.0 and math.isnan(filled[2].b)


def test_dedupe_by_key_is_explicit(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, 7, "c"), (2, 1, None), (2, 0, "z")],
                               "k long, d long, v string")
    got = sorted(tuple(r) for r in filters.dedupe_by_key(df, ["k"], ["d", "v"]).collect())
    assert got == [(1, 7, "c"), (2, 1, None)]
    got = sorted(tuple(r) for r in filters.dedupe_by_key(df, ["k"], ["d", "v"], drop_null="v").collect())
    assert got == [(1, 7, "c"), (2, 0, "z")]


def test_word_count_is_case_sensitive(spark):
    df = spark.createDataFrame([("RK_v4 rk_v4\\tRK_v4",), ("  ",), (None,)], "s string")
    df = df.selectExpr("replace(s, '\\\\t', '\\t') AS s")
    assert {r.token: r["count"] for r in filters.word_count(df, "s").collect()} == {"RK_v4": 2, "rk_v4": 1}
