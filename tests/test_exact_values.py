"""Values that must survive text formats and arithmetic exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from docshift.functions.expressions import parse_timestamp_text
from docshift.operators.documents import metadata_map
from docshift.plans.streams import table_stream
from docshift.sources.csv import write_csv_tables


def test_csv_keeps_outer_white_space_and_replaces_earlier_output(spark, tmp_path):
    rows = [(1, "  padded "), (2, "\tx"), (3, "a,\"b\"\n")]
    for part in (rows, rows[:2]):
        write_csv_tables({"t": spark.createDataFrame(part, "id long, s string")}, str(tmp_path))
        back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{tmp_path}/t.csv")
        assert sorted((int(r.id), r.s) for r in back.collect()) == part


def test_metadata_keeps_numbers_as_written(spark):
    cases = {
        '{"a":1.50,"b":1e5,"c":"7"}': {"a": "1.50", "b": "1e5", "c": "7"},
        '{"a":{"x":[1,2]},"b":"say \\"3\\""}': {"a": '{"x":[1,2]}', "b": 'say "3"'},
        "{'a':1}": None,
        '{"a":1}xyz': None,
        '{"a":': None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.m for r in df.select("t", metadata_map(F.col("t")).alias("m")).collect()} == cases


def test_timestamps_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        df = spark.createDataFrame([("2022-03-27 02:30:00",), ("2022-03-27 02:30:00\n",)], "t string")
        got = [r[0] for r in df.select(parse_timestamp_text("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2022-03-27 02:30:00", None]


def test_a_table_of_part_files_streams_whole(spark, tmp_path):
    spark.range(30).repartition(3).write.parquet(f"{tmp_path}/t.parquet")
    stream = table_stream(spark, str(tmp_path), "t")
    query = stream.writeStream.format("memory").queryName("parts").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("parts").count() == 30
