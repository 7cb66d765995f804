"""Readers of raw exports: render the Parquet tables as text files, read them back, compare."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from earshot.sources import files, sidecars, tables
from earshot.sources.logs import parse_mismatches
from earshot.sources.metadata import typed_song_metadata
from tests.oracle import rows_of_spark


def _bag(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="earshot-sources-")


def test_interactions_round_trip_gzip_tsv(spark, sf001, scratch):
    src = tables.read_table(spark, sf001, "listens")
    path = os.path.join(scratch, "listens_tsv")
    src.repartition(3).write.csv(
        path, sep="\t", compression="gzip", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    back = tables.read_interactions(spark, path)
    assert back.schema == tables.LISTENS_SCHEMA
    assert _bag(back) == _bag(src)


def test_labels_round_trip_tsv(spark, sf001, scratch):
    src = tables.read_table(spark, sf001, "genre_labels")
    path = os.path.join(scratch, "labels_tsv")
    src.coalesce(1).write.csv(path, sep="\t", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert _bag(tables.read_labels(spark, path)) == _bag(src)


def test_features_read_with_sidecar_schema(spark, sf001, scratch):
    side = tables.read_table(spark, sf001, "attribute_sidecars")
    side_dir = os.path.join(scratch, "sidecars")
    os.makedirs(side_dir)
    # One description file per family, lines in order, as the raw layout stores them.
    for r in side.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("l")).collect():
        with open(os.path.join(side_dir, f"{r.dataset}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(x.line for x in r.l) + "\n")
    read_back = sidecars.read_sidecar_files(spark, side_dir)
    assert _bag(read_back) == _bag(side.select("dataset", "line_no", "line"))
    catalog = sidecars.attribute_catalog(read_back)
    src = tables.read_table(spark, sf001, "moment_features")
    path = os.path.join(scratch, "moments_csv")
    src.repartition(4).write.csv(path, compression="gzip", nullValue="")
    back = sidecars.read_features(spark, path, catalog, "moments-v1")
    assert back.columns == [c.lower() for c in src.columns]
    assert back.count() == src.count()
    assert _bag(back.select("track_ref")) == _bag(src.select("track_ref"))
    renamed = sidecars.rename_by_position(back)
    assert renamed.columns[0] == "feature_0000" and renamed.columns[-1] == "track_id"


def test_log_lines_round_trip(spark, sf001, scratch):
    src = tables.read_table(spark, sf001, "mismatch_lines")
    path = os.path.join(scratch, "mismatch.log")
    lines = [r.line for r in src.orderBy("line_no").collect()]
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))  # no final newline, like a log cut mid-write
    back = parse_mismatches(tables.read_log_lines(spark, path)).drop("line_no")
    assert _bag(back) == _bag(parse_mismatches(src).drop("line_no"))


def test_dataset_sizes_match_disk(spark, sf001):
    paths = {n: os.path.join(sf001, f"{n}.parquet") for n in ("listens", "song_meta")}
    rows = {r.dataset: r for r in files.dataset_sizes(spark, paths).collect()}
    for n, p in paths.items():
        assert rows[n].bytes == os.path.getsize(p) and rows[n].files == 1
    assert rows["total"].bytes == sum(os.path.getsize(p) for p in paths.values())


def test_line_counts_preview_and_domain(spark, scratch):
    d = os.path.join(scratch, "text")
    os.makedirs(d)
    with open(os.path.join(d, "a.txt"), "w") as fh:
        fh.write("x,real\ny,NUMERIC\nz,real \n")
    with open(os.path.join(d, "b.txt"), "w") as fh:
        fh.write("k,string\r\n")
    counts = {r.file_name: r.line_count for r in files.line_counts_per_file(spark, d).collect()}
    assert counts == {"a.txt": 3, "b.txt": 1}
    prev = files.file_preview(spark, d, 2).collect()
    assert sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in prev) == [
        ("a.txt", 1, "x,real"), ("a.txt", 2, "y,NUMERIC"), ("b.txt", 1, "k,string"),
    ]
    domain = [r.value for r in files.field_domain(spark, d, 2).collect()]
    # The text reader splits lines at \r\n too, so a carriage return never reaches a field.
    assert domain == ["NUMERIC", "real", "real ", "string"]


def test_typed_metadata_conversions(spark):
    # Made-up summary rows covering the text forms of the numeric columns.
    rows = [
        ("S1", " 0.5 ", " 12 ", "-1"),
        ("S2", "NaN", "+7", "abc"),
        ("S3", "", "99999999999", None),
        ("S4", None, "1.5", " 3 "),
    ]
    base = spark.createDataFrame(rows, "song_id string, song_hotttnesss string, track_7digitalid string, artist_playmeid string")
    for c in ("title", "release", "artist_id", "artist_name", "artist_mbid", "artist_location", "analyzer_version", "genre"):
        base = base.withColumn(c, F.lit(None).cast("string"))
    for c in ("artist_latitude", "artist_longitude", "artist_familiarity", "artist_hotttnesss"):
        base = base.withColumn(c, F.lit(None).cast("double"))
    for c in ("artist_7digitalid", "release_7digitalid", "idx_artist_terms", "idx_similar_artists"):
        base = base.withColumn(c, F.lit(0))
    out = {r.song_id: r for r in typed_song_metadata(base).collect()}
    assert out["S1"].song_hotttnesss == 0.5 and out["S1"].track_7digitalid == 12 and out["S1"].artist_playmeid == -1
    assert out["S2"].song_hotttnesss != out["S2"].song_hotttnesss and out["S2"].track_7digitalid == 7
    assert out["S2"].artist_playmeid is None
    assert out["S3"].song_hotttnesss is None and out["S3"].track_7digitalid is None
    assert out["S4"].track_7digitalid is None and out["S4"].artist_playmeid == 3
