"""Table-change operators, clustered writes, id assignment and file loads
on small rows and files built here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from millrace.operators import tables
from millrace.sources import extracts, files


def test_update_and_delete_leave_null_conditions_alone(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")
    cond = F.col("v") == "a"
    up = {r.id: r.v for r in tables.update_where(df, cond, {"v": F.lit("z")}).collect()}
    assert up == {1: "z", 2: None, 3: "c"}
    assert sorted(r.id for r in tables.delete_where(df, cond).collect()) == [2, 3]
    assert tables.rows_affected(df, cond) == 1
    assert tables.rows_affected(df, F.col("v") == "none") == 0


def test_defaults_and_schema_sync(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id int, v string")
    out = tables.apply_defaults(df, {"v": "dflt", "run_id": "r1"})
    assert sorted(map(tuple, out.collect())) == [(1, "dflt", "r1"), (2, "x", "r1")]
    delta = spark.createDataFrame([(3, 1.5)], "id int, score double")
    synced = tables.sync_schema(df, delta)
    assert synced.columns == ["id", "score"]
    assert sorted(map(tuple, synced.collect())) == [(1, None), (2, None)]


def test_reindex_and_extremes(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 9), ("d", 1), ("e", None)], "k string, m int")
    spine = spark.createDataFrame([("a",), ("z",)], "k string")
    assert sorted(map(tuple, tables.reindex(df, ["k"], spine).collect())) == [("a", 5), ("z", None)]
    ext = sorted((r.k, r.extreme) for r in tables.extremes_with_ties(df, "m").collect())
    assert ext == [("b", "highest"), ("c", "highest"), ("d", "lowest")]


def test_assign_ids_is_dense_and_follows_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        ((F.col("id") * 7919) % 5000).alias("k"))
    out = tables.assign_ids(df, ["k"], start=101, step=2).collect()
    pairs = sorted((r.k, r.id) for r in out)
    assert [i for _, i in pairs] == list(range(101, 101 + 2 * 5000, 2))


def test_write_clustered_sorts_each_file(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="clustered-"), "t")
    df = spark.range(0, 2000).select((F.col("id") * 37 % 2000).alias("k"), F.lit("x").alias("v"))
    tables.write_clustered(df, out, ["k"], files=4)
    back = spark.read.parquet(out)
    assert back.count() == 2000
    ranges = (back.groupBy(F.input_file_name().alias("f"))
                  .agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo").collect())
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))


def test_load_csv_skips_bad_rows_and_lists_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("id,name,amount\n1,ann,10\n2,NULL,x\n3,bo,30,extra\n4,,40\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a table\n")
    schema = "id int, name string, amount int"
    from pyspark.sql.types import _parse_datatype_string
    st = _parse_datatype_string(schema)
    good = files.load_csv(spark, os.path.join(folder, "a.csv"), st, null_tokens=("", "NULL"),
                          skip_bad_rows=True)
    assert sorted((r.id, r.name, r.amount) for r in good.collect()) == [(1, "ann", 10), (4, None, 40)]
    with pytest.raises(Exception):
        files.load_csv(spark, os.path.join(folder, "a.csv"), st).collect()
    listed = files.list_files(spark, folder, pattern=r"\.csv$").collect()
    assert [r.file_name for r in listed] == ["a.csv"] and listed[0].size_bytes > 0


def test_sizing_scales_partitions_with_input():
    from millrace.session import MIB, sizing_for
    small = sizing_for(10 * MIB, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sizing_for(100 * 1024 ** 4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * MIB)
    assert big["spark.sql.autoBroadcastJoinThreshold"] == small["spark.sql.autoBroadcastJoinThreshold"]


def test_fields_split_on_commas_outside_quotes(spark):
    expected = {
        ",C1,x": ["", "C1", "x"], '"abc"d,e': ['"abc"d', "e"], 'a"b,c"d,e': ['a"b,c"d', "e"],
        ' "a,b",c': [' "a,b"', "c"], '"say ""hi"", you",2,': ['say "hi", you', "2", ""], "": [""],
    }
    lines = spark.createDataFrame([(line,) for line in expected], "line string")
    found = lines.select("line", extracts.split_fields(F.col("line")).alias("fields")).collect()
    assert {r.line: r.fields for r in found} == expected
