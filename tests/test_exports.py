"""Delivered text files against typed tables, on small files written for the tests."""

from __future__ import annotations

import gzip
import math

from pyspark.sql import functions as F

from earshot.plans import exports
from earshot.plans.exports import compare_exports, match_rows
from earshot.sources import sidecars, tables


def write(folder, name: str, text: str) -> str:
    folder.mkdir()
    with gzip.open(folder / name, "wb") as out:
        out.write(text.encode())
    return str(folder)


def test_lines_become_typed_rows(spark, tmp_path):
    text = '1,"a, ""b""",2.5\r\n2,,NaN\nx, c ,?\n3,"",1e3\n4,d\n5,e,1,6\n\nn,s,x\n'
    schema = "n int, s string, x double"
    from pyspark.sql.types import StructType

    found = tables.read_delimited(spark, write(tmp_path / "in", "a.csv.gz", text), StructType.fromDDL(schema), header=True, malformed="bad")
    rows = sorted((tuple(r) for r in found.collect()), key=str)
    assert [r for r in rows if r[3]] == [(4, "d", None, True), (5, "e", 1.0, True), (None, None, None, True)]
    good = [r for r in rows if not r[3]]
    assert math.isnan(good[1][2])
    assert [r[:2] if i == 1 else r[:3] for i, r in enumerate(good)] == [(1, 'a, "b"', 2.5), (2, None), (3, None, 1000.0), (None, " c ", None)]
    assert found.where("bad").count() == 3 and found.where("NOT bad").select("s").count() == 4


def test_fields_of_tab_separated_files_are_never_quoted(spark, tmp_path):
    path = write(tmp_path / "in", "a.tsv.gz", 'u\t"s\t1\nu\t s"\\\t-2\r\nu\ts\t99999999999\nu\ts\t1\t\n')
    found = tables.read_interactions(spark, path, malformed="bad").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("u", ' s"\\', -2, False), ("u", '"s', 1, False), ("u", "s", 1, True), ("u", "s", None, False)
    ]


def test_every_table_row_is_used_once(spark):
    nan = math.nan
    ours = [(1, nan, False)] * 3 + [(None, 1.0, False)] * 2 + [(2, 2.0, False), (1, nan, True), (9, None, False)]
    theirs = [(1, nan)] * 2 + [(None, 1.0)] * 4 + [(3, 2.0)]
    found = match_rows(spark.createDataFrame(ours, "a int, b double, malformed boolean"), spark.createDataFrame(theirs, "a long, b double"))
    assert found.first().asDict() == {"lines": 8, "malformed": 1, "matched": 4, "export_only": 3, "table_only": 3}
    none = match_rows(spark.createDataFrame([], "a int, malformed boolean"), spark.createDataFrame([], "a int"))
    assert tuple(none.first()) == (0, 0, 0, 0, 0)


def test_larger_tables_are_compared_by_more_tasks(spark, monkeypatch, capsys):
    table = spark.range(4_000).selectExpr("id % 3000 AS a", "if(id % 2 = 0, 'x', NULL) AS b")
    export = table.where("a > 9").withColumn("malformed", F.lit(False))
    plain = match_rows(export, table).first()
    monkeypatch.setattr(exports, "VALUES_PER_TASK", 100)
    found = match_rows(export, table)
    found.explain()
    assert "80), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert found.first() == plain and plain.matched == export.count()


def test_exported_features_keep_their_values(spark, sf0001, tmp_path):
    table = tables.read_table(spark, sf0001, "moment_features")
    lines = [",".join("?" if v is None else str(v) for v in row).replace("nan", "NaN") for row in table.collect()]
    path = write(tmp_path / "in", "a.csv.gz", "\n".join([*lines, lines[0] + ",1"]) + "\n")
    found = compare_exports(spark, {"moment_features": path}, sf0001).first()
    assert (found.source, found.lines, found.malformed, found.matched) == ("moment_features", len(lines) + 1, 1, len(lines))
    assert (found.export_only, found.table_only) == (0, 0)
    catalog = sidecars.attribute_catalog(tables.read_table(spark, sf0001, "attribute_sidecars"))
    assert [f.dataType.simpleString() for f in sidecars.read_features(spark, path, catalog, "moments-v1").schema] == ["double"] * 10 + ["string"]
