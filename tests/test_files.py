"""CSV scan and sink: quoted newlines, doubled quotes, null versus empty."""

from __future__ import annotations

from pathlib import Path

from toxlens.sources.files import csv_scan, csv_sink, parquet_sink

CSV = ',count,class,tweet\n0,3,0,"one\ntwo, x, y"\n1,3,2,"say ""hi"", ok"\n2,3,1,"p\nq"\n'


def test_csv_quoting(spark, scratch_dir):
    path = Path(scratch_dir) / "in.csv"
    path.write_text(CSV)
    df = csv_scan(spark, str(path))
    rows = df.orderBy("_c0").collect()
    assert len(rows) == 3
    assert dict(df.dtypes)["class"] == "int"
    assert rows[0]["tweet"] == "one\ntwo, x, y"
    assert rows[1]["tweet"] == 'say "hi", ok'


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    # Made-up posts with the awkward characters a raw export carries.
    rows = [
        (1, 3, 'a "q", b\nline2\r\n', None),
        (2, None, "", 1),
        (3, 4, None, 2),
        (4, 5, "  lead\ttab ", 0),
        (5, 6, '😀 &amp; ""', 1),
        (6, 7, "\xa0", 1),
    ]
    schema = "row_no bigint, count int, tweet string, class int"
    df = spark.createDataFrame(rows, schema)
    csv_sink(df, f"{scratch_dir}/out")
    back = csv_scan(spark, f"{scratch_dir}/out", schema=schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_parquet_sink_reads_back(spark, scratch_dir):
    df = spark.createDataFrame([(1, ["a", "b"])], "id long, t array<string>")
    back = parquet_sink(df, f"{scratch_dir}/p")
    assert back.collect() == df.collect()


def test_one_csv_file_with_line_breaks_is_read_by_many_tasks(spark, scratch_dir):
    # Made-up texts: every kind of quote and line break, at every distance from the ends of the blocks.
    texts = ['a\nb', 'say "x"\n\n"y', "", None, "plain", "\r\nend\r", '"\n"', "long\n" * 60, " , "]
    rows = [(k, texts[k * k % 7 + k % 3]) for k in range(2000)]
    csv_sink(spark.createDataFrame(rows, "k long, text string"), scratch_dir, single_file=True)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    for block in (997, 20_000):
        spark.conf.set(size, str(block))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            read = csv_scan(spark, scratch_dir, schema="k long, text string")
            assert read.rdd.getNumPartitions() > 1
            assert sorted(map(tuple, read.collect())) == rows
        finally:
            spark.conf.set(size, before)
            spark.conf.unset("spark.sql.files.openCostInBytes")
