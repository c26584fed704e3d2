from pyspark.sql import functions as F

from clickweave.operators import reports


def test_segment_codes_boundaries(spark):
    df = spark.createDataFrame([(0.1,), (0.0,), (0.05,), (0.7,), (0.5,)], "w double")
    got = [sorted(r[0]) for r in df.select(reports.segment_codes(F.col("w"))).collect()]
    assert got == [[10, 20], [0, 10], [1, 10, 20], [6, 10, 20], [10, 20]]


def test_segment_means_show_empty_segments(spark):
    df = spark.createDataFrame([(1, [0.0, 0.2]), (2, [0.0, 0.4])], "user_id long, weights array<double>")
    out = {r.segment: (r.users, r.means) for r in reports.segment_means(df, F.col("weights")[1], "weights", 2).collect()}
    assert out[10][0] == 2 and out[10][1][0] == 0.0 and abs(out[10][1][1] - 0.3) < 1e-12
    assert out[6] == (0, None)
    assert len(out) == 9


def test_label_histogram_edges(spark):
    df = spark.createDataFrame([(1.0, 1), (0.5, 0), (0.49, 0), (9.0, 1), (8.5, 1), (None, 1)],
                               "active_level double, label int")
    got = {(r.bin, r.label): r.rows for r in reports.label_histogram(df, "active_level").collect()}
    assert len(got) == 22
    assert got[(2, 1)] == 1 and got[(1, 0)] == 1 and got[(0, 0)] == 1 and got[(10, 1)] == 1 and got[(9, 1)] == 1
    assert sum(got.values()) == 5


def test_cluster_of(spark):
    df = spark.createDataFrame([([0.0, 0.3, 0.3],), ([0.0, 0.0],)], "w array<double>")
    assert [r[0] for r in df.select(reports.cluster_of(F.col("w"))).collect()] == [1, -1]


def test_breakdown_counts_distinct_users_and_zeros(spark):
    df = spark.createDataFrame([(1, 1, "12-15", 2), (1, 1, "12-15", 2), (2, 2, "41-50", None)],
                               "user_id long, gender long, age_band string, city_level long")
    got = {(r.dimension, r.value): r.n for r in reports.audience_breakdown(df, distinct_users=True).collect()}
    assert len(got) == 15
    assert got[("all", "all")] == 2 and got[("city_level", "2")] == 1 and got[("city_level", "5")] == 0
    rows = {(r.dimension, r.value): r.n for r in reports.audience_breakdown(df, distinct_users=False).collect()}
    assert rows[("all", "all")] == 3 and rows[("gender", "1")] == 2
