"""Loading delivered listens lines as a stream, through stops and restarts.  All lines are made up."""

from __future__ import annotations

import os

from earshot.streaming import raw_listens
from earshot.streaming.listens_stream import read_listens_stream
from tests.oracle import assert_matches_sql

LINES = {
    "u\ts\t3": ("u", "s", 3, None),
    "u\ts\t\r": ("u", "s", None, None),
    " u\ts \t+7": (" u", "s ", 7, None),
    "u\ts\t-2147483648": ("u", "s", -2147483648, None),
    "u\ts": (None, None, None, "fields"),
    "u\ts\t1\t": (None, None, None, "fields"),
    "": (None, None, None, "fields"),
    "\ts\tx": (None, None, None, "id"),
    "u\t\t1": (None, None, None, "id"),
    "u\ts\t2147483648": (None, None, None, "plays"),
    "u\ts\t1.0": (None, None, None, "plays"),
    "u\ts\t 1": (None, None, None, "plays"),
}


def test_no_line_is_lost_or_repeated(spark, tmp_path):
    source, out, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))
    expected = {}
    for delivery in range(3):
        rows = [(100 * delivery + i, "listens", "f", line) for i, line in enumerate(LINES)]
        spark.createDataFrame(rows, raw_listens.EXPORT_LINES_SCHEMA).repartition(2).write.mode("append").parquet(source)
        expected |= {n: LINES[line] for n, _, _, line in rows}
        for _ in range(2):
            stream = read_listens_stream(spark, source, 1, schema=raw_listens.EXPORT_LINES_SCHEMA)
            raw_listens.load_lines(stream.select("line_no", "file", "line"), out, progress)
            found = raw_listens.loaded_lines(spark, out).collect()
            assert len(found) == len(expected)
            assert {r.line_no: (r.user_id, r.song_id, r.plays, r.problem) for r in found} == expected
            # As if the job had stopped after its last batch was written but before that was noted.
            last = max((int(name) for name in os.listdir(f"{progress}/commits") if name.isdigit()))
            for name in (f"{last}", f".{last}.crc"):
                if os.path.exists(f"{progress}/commits/{name}"):
                    os.remove(f"{progress}/commits/{name}")


def test_all_lines_equal_sql(spark, sf001):
    assert_matches_sql(raw_listens.raw_listens_stream_ingest(spark, sf001), sf001, raw_listens.RAW_LISTENS_SQL)
