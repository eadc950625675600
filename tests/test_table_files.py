"""CSV files keep what their table holds, and damaged records are set aside."""

from pyspark.sql import functions as F

from panelforge.sources.tables import csv_sink, load_csv


def test_csv_keeps_blanks_and_microseconds(spark, tmp_path):
    table = spark.sql("select 1 id, ' Republican ' party, timestamp'2020-01-02 03:04:05.123456' at")
    read = load_csv(spark, csv_sink(table, str(tmp_path / "csv")), table.schema).rows
    assert read.select("id", "party", F.unix_micros("at")).first() == table.select("id", "party", F.unix_micros("at")).first()


def test_damaged_records_are_listed_with_their_text(spark, tmp_path):
    # Made-up records, some of them damaged on purpose.
    lines = ["id,name,size", '1,"a ""b"", c\nd",1.5', "2,NA,NA", "3,,", "4,x", "5,x,1,1", "six,x,1", "7,x,large", r"8, \n ,-2e3", '9,"",0']
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    loaded = load_csv(spark, str(tmp_path / "in.csv"), spark.createDataFrame([], "id int, name string, size double").schema)
    assert sorted(map(tuple, loaded.rows.collect())) == [(1, 'a "b", c\nd', 1.5), (2, None, None), (3, None, None), (8, r" \n ", -2000.0), (9, None, 0.0)]
    assert sorted(r.record.strip() for r in loaded.damaged.collect()) == ["4,x", "5,x,1,1", "7,x,large", "six,x,1"]
