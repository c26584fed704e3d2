import tempfile

from pyspark.sql import functions as F

from clickweave.sources import records, storage


def test_replace_partition_is_rerunnable(spark):
    table = tempfile.mkdtemp(prefix="table-test-") + "/t"
    a = spark.createDataFrame([(1,), (2,)], "x long")
    storage.replace_partition(a, table, {"day": 1})
    storage.replace_partition(a, table, {"day": 2})
    storage.replace_partition(a, table, {"day": 2})
    storage.replace_partition(spark.createDataFrame([], "x long"), table, {"day": 1})
    got = {r.day: r.rows for r in storage.partition_rows(spark, table).collect()}
    assert got == {2: 2}


def test_append_keeps_rows(spark):
    table = tempfile.mkdtemp(prefix="table-test-") + "/t"
    a = spark.createDataFrame([(1,)], "x long")
    storage.append_partition(a, table, {"day": 5})
    storage.append_partition(a, table, {"day": 5})
    assert storage.read_table(spark, table).where(F.col("day") == 5).count() == 2


def test_nested_records_round_trip(spark):
    # Made-up records; the address is a reserved example domain.
    df = spark.createDataFrame([(7, [("b", 3, None), ("a", None, "a@example.invalid")]), (8, [])],
                               records.RECORD)
    back = records.decode_records(records.encode_records(df)).orderBy("id").collect()
    assert back[0]["id"] == 7 and [tuple(p) for p in back[0]["person"]] == [("b", 3, None), ("a", None, "a@example.invalid")]
    assert back[1]["person"] == []


def test_partition_sizes_match_the_file_system(spark):
    import os

    table = tempfile.mkdtemp(prefix="table-test-") + "/t"
    df = spark.range(100).select((F.col("id") % 3 + 20240311).alias("day"), F.col("id").alias("x"))
    df.repartition(2).write.partitionBy("day").parquet(table)
    got = {r.day: (r.rows, r.files, r.bytes) for r in storage.partition_sizes(spark, table).collect()}
    want = {}
    for d in (20240311, 20240312, 20240313):
        folder = f"{table}/day={d}"
        names = [n for n in os.listdir(folder) if n.endswith(".parquet")]
        want[d] = (sum(1 for i in range(100) if i % 3 + 20240311 == d), len(names),
                   sum(os.path.getsize(os.path.join(folder, n)) for n in names))
    assert got == want
