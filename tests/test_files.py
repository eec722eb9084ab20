"""CSV folders and JSON reports give back exactly what was written."""

import math

from claimrisk.sources.csv import read_csv, write_csv


def test_csv_roundtrip_keeps_odd_values(spark, scratch_dir):
    # Made-up rows for the test: awkward text, NULL against empty, NaN and exact doubles.
    rows = [(1, "  lead and trail  ", 0.1 + 0.2), (2, "", float("nan")), (3, None, None),
            (4, 'quote " comma , newline \n end', 1e-300), (5, "NaN", -0.0), (5, "NaN", -0.0),
            (6, "x" * 2500, 121000.0), (7, "é ø ß 中", 5e-324)]
    df = spark.createDataFrame(rows, "id bigint, s string, v double")
    path = f"{scratch_dir}/csv"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()
    def key(r):
        return (r[0], str(r[1]))

    def norm(r):
        v = r[2]
        return (r[0], r[1], "nan" if isinstance(v, float) and math.isnan(v) else v)
    assert sorted(map(norm, back), key=key) == sorted(map(norm, rows), key=key)


def test_publish_once_writes_whole_artifact_once(spark, scratch_dir):
    from claimrisk.session import publish_once
    target = f"{scratch_dir}/artifact"
    calls = []

    def write(path):
        calls.append(path)
        spark.range(3).write.parquet(path)
    first = publish_once(spark, target, write)
    assert publish_once(spark, target, write) == first == calls[0] and len(calls) == 1
    assert spark.read.parquet(first).count() == 3


def test_of_two_racing_writers_one_artifact_counts(spark, scratch_dir):
    from claimrisk.session import publish_once
    target, inner = f"{scratch_dir}/raced", []

    def slow(path):
        # The other writer finishes while this one is still at work.
        inner.append(publish_once(spark, target, lambda p: spark.range(2).write.parquet(p)))
        spark.range(3).write.parquet(path)
    assert publish_once(spark, target, slow) == inner[0]
    assert spark.read.parquet(inner[0]).count() == 2


def test_replaced_data_gets_another_tag(spark, scratch_dir):
    from claimrisk.session import input_fingerprint, source_tag
    path = f"file://{scratch_dir}/table"
    spark.range(3).write.parquet(path)
    before, source = input_fingerprint(spark, path), source_tag(spark, path)
    assert input_fingerprint(spark, path) == before
    spark.range(4).write.mode("overwrite").parquet(path)
    assert input_fingerprint(spark, path) != before and source_tag(spark, path) == source
