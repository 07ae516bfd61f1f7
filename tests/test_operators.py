"""Operators against brute-force versions on small made-up tables with awkward rows."""

from datetime import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from visitwise.operators.relational import bounded_broadcast, flag_no_match
from visitwise.operators.windows import latest_per_key, rank_newest_first, rank_oldest_first


def _rows():
    # A hot key with many rows over several days, ties on date, NULL ids, a NULL key group and NULL dates.
    rows = []
    for i in range(300):
        rows.append(("hot", dt(2024, 1, 1 + i % 9, i % 5), i if i % 7 else None))
    rows += [("a", dt(2024, 3, 1), 5), ("a", dt(2024, 3, 1), 5), ("a", dt(2024, 2, 1), None)]
    rows += [(None, dt(2024, 5, 1), 1), (None, dt(2024, 5, 2), 2), ("b", None, 3), ("b", dt(2024, 1, 1), 4)]
    return rows


def test_numbering_matches_plain_row_number(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp_ntz, id long")
    got = rank_newest_first(df, "k", "ts", "id")
    plain = df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("k").orderBy(F.col("ts").desc_nulls_last(), F.col("id").desc_nulls_last()))
    )
    # Numbers are a permutation 1..n per key, and the ordering fields sit at the same positions.
    key = ["k", "rn"]
    a = {(r["k"], r["rn"]): (r["ts"], r["id"]) for r in got.collect()}
    b = {(r["k"], r["rn"]): (r["ts"], r["id"]) for r in plain.collect()}
    assert a == b
    assert got.count() == df.count()
    assert got.groupBy(*key).count().where("count > 1").count() == 0


def test_oldest_first_numbering(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp_ntz, id long")
    got = rank_oldest_first(df.select("k", "ts"), "k", "ts")
    plain = df.select("k", "ts").withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("ts")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_latest_per_key(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp_ntz, id long")
    got = {r["k"]: (r["ts"], r["id"]) for r in latest_per_key(df, "k", "ts", "id").collect()}
    assert got["a"] == (dt(2024, 3, 1), 5)
    assert got["b"] == (dt(2024, 1, 1), 4)
    assert got[None] == (dt(2024, 5, 2), 2)


def test_flag_no_match_keeps_rows(spark):
    left = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    right = spark.createDataFrame([("x",), ("x",), (None,)], "k string")
    got = {r["k"]: r["nm"] for r in flag_no_match(left, right, "k", "nm").collect()}
    assert got == {"x": False, "y": True, None: True}


def test_size_checks(spark):
    small = spark.range(10)
    hinted = bounded_broadcast(small, 10**6)._jdf.queryExecution().analyzed().toString()
    plain = bounded_broadcast(small, 8)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()


def test_relational_helpers(spark):
    from visitwise.config import ReportConfig
    from visitwise.operators import relational as R

    cfg = ReportConfig()
    df = spark.createDataFrame(
        [("m1", 1, "Completed", dt(2024, 1, 2)), ("m1", None, "Completed", dt(2024, 1, 1)), (None, 3, "Completed", dt(2024, 1, 3)),
         ("m2", 4, "Scheduled", dt(2024, 1, 4)), ("m2", 4, "Completed", dt(2023, 1, 4))],
        "mrn string, csn long, appt_status string, appt_date timestamp_ntz",
    )
    renamed = R.project_rename(df, {"mrn": "12_key", "csn": "id"})
    assert renamed.columns == ["12_key", "id"]
    start = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    assert R.filter_status_window(df, "Completed", start, cfg).count() == 3
    assert R.drop_null_keys(df, "mrn").count() == 4
    counts = {r["mrn"]: r["n"] for r in R.count_by_key(df, ["mrn"], "csn").collect()}
    assert counts == {"m1": 1, None: 1, "m2": 2}
    cond = {r["mrn"]: r["done"] for r in R.conditional_counts(df, ["mrn"], {"done": F.col("appt_status") == "Completed"}).collect()}
    assert cond == {"m1": 2, None: 1, "m2": 1}
    firsts = R.count_and_first_date(df, ["mrn", "appt_status"], "csn", "appt_date", "n", "first")
    assert firsts.where("mrn = 'm1'").first()["first"] == dt(2024, 1, 1)
    other = spark.createDataFrame([("m2",), (None,)], "mrn string")
    assert sorted(r.mrn for r in R.keep_matching(df, other, "mrn").collect()) == ["m2", "m2"]
    joined = R.join_features(other, [counts_df(spark)], "mrn")
    assert {r["mrn"]: r["extra"] for r in joined.collect()} == {"m2": 7, None: None}
    assert R.distinct_rows(df.unionAll(df)).count() == df.count()


def counts_df(spark):
    return spark.createDataFrame([("m2", 7), ("m9", 1)], "mrn string, extra long")


def test_ascending_key_matches_window_order(spark):
    from visitwise.operators.windows import ascending_key, newest_first

    df = spark.createDataFrame(_rows(), "k string, ts timestamp_ntz, id long")
    key = ascending_key((newest_first("ts"), True), (-F.col("id"), True))
    got = {r["k"]: r["best"] for r in df.groupBy("k").agg(F.min_by(F.struct("ts", "id"), key).alias("best")).collect()}
    want = {r["k"]: (r["ts"], r["id"]) for r in latest_per_key(df, "k", "ts", "id").collect()}
    assert {k: (v["ts"], v["id"]) for k, v in got.items()} == want


def test_hot_key_numbering_is_spread_across_partitions(spark):
    # One made-up key holding most rows, spread over 40 days.
    rows = [("hot", dt(2024, 1, 1 + i % 28, i % 24), i) for i in range(4000)]
    rows += [("hot", dt(2024, 2, 1 + i % 12), 10_000 + i) for i in range(1000)]
    rows += [(f"p{i}", dt(2024, 3, 1), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rank_newest_first(df, "k", "ts", "id").withColumn("pid", F.spark_partition_id())
        hot = got.where("k = 'hot'")
        assert hot.select("pid").distinct().count() >= 4
        numbers = [r.rn for r in hot.select("rn").collect()]
        assert sorted(numbers) == list(range(1, 5001))
        newest = hot.orderBy("rn").first()
        assert (newest.ts, newest.id) == (dt(2024, 2, 12), 10_995)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
