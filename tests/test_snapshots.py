"""Snapshot file names, screening and parsing on small made-up files."""

from __future__ import annotations

import datetime as dt

from candlewick.plans import snapshot_jobs
from candlewick.schema import SNAPSHOT_FILE_SCHEMA
from candlewick.sources import snapshots as S

LANDED = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)


def files(spark, named_bodies):
    rows = [(n, b, len(b.encode()), LANDED) for n, b in named_bodies]
    return spark.createDataFrame(rows, SNAPSHOT_FILE_SCHEMA)


def test_newest_date_over_all_coins(spark):
    f = files(spark, [("a_2024-01-02.json", "[]"), ("a_2024-01-03.json", "[]"), ("b_2024-01-02.json", "[]"),
                      ("bad_name.json", "[]"), ("c_2024-02-30.json", "[]")])
    assert [r.file_name for r in S.latest_snapshot_files(f).collect()] == ["a_2024-01-03.json"]


def test_coin_may_hold_underscores(spark):
    r = S.named_files(files(spark, [("my_coin_2024-01-03.json", "[]")])).first()
    assert (r.coin, r.snapshot_date) == ("my_coin", dt.date(2024, 1, 3))


def test_screen_reasons(spark):
    # Made-up bodies for the test: each breaks one screening rule.
    bodies = {
        "z_2024-01-01.json": "",
        "m_2024-01-01.json": "[[1,2",
        "o_2024-01-01.json": '{"e":1}',
        "e_2024-01-01.json": "[]",
        "w_2024-01-01.json": "[[1,2,3,4,5,6]]",
        "n_2024-01-01.json": "[[1,null,null,null,null]]",
        "s_2024-01-01.json": "[[1,2,3,4,5],[2,3,4,5]]",
    }
    got = {r.file_name: (r.accepted, r.reason) for r in S.screen_files(files(spark, bodies.items())).collect()}
    assert got == {
        "z_2024-01-01.json": (False, "zero_bytes"), "m_2024-01-01.json": (False, "not_json"),
        "o_2024-01-01.json": (False, "not_array"), "e_2024-01-01.json": (False, "empty"),
        "w_2024-01-01.json": (False, "wrong_width"), "n_2024-01-01.json": (False, "no_price"),
        "s_2024-01-01.json": (True, None),
    }


def test_parse_coerces_prices_and_keeps_rows(spark):
    f = files(spark, [("a_2024-01-01.json", '[[1000, 1.5, "2", null, "x"], [2000, 1, 2, 3]]')])
    rows = S.parse_candles(S.accepted_files(f)).orderBy("seq").collect()
    assert [(r.timestamp_ms, r.open, r.high, r.low, r.close) for r in rows] == [
        (1000, 1.5, 2.0, None, None), (2000, 1.0, 2.0, 3.0, None)]


def test_read_snapshot_folder_keeps_zero_byte_files(spark, scratch):
    # Made-up downloads for the test: one good file, one empty file, one that is not a snapshot.
    import os
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "my coin+1_2024-01-03.json"), "w") as fh:
        fh.write("[[1704067200000, 100, 104, 95, 103]]")
    open(os.path.join(folder, "b_2024-01-03.json"), "w").close()
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("ignored")
    files = S.read_snapshot_folder(spark, folder)
    got = {r.file_name: (r.body, r.size_bytes) for r in files.collect()}
    assert got == {"my coin+1_2024-01-03.json": ("[[1704067200000, 100, 104, 95, 103]]", 36),
                   "b_2024-01-03.json": ("", 0)}
    reasons = {r.file_name: r.reason for r in S.screen_files(files).collect()}
    assert reasons == {"my coin+1_2024-01-03.json": None, "b_2024-01-03.json": "zero_bytes"}


def test_bodies_that_are_almost_right(spark):
    # Made-up bodies: elements that are no arrays, text after the array, and strings that only look like numbers.
    bodies = {
        "a_2024-01-01.json": "[1,2,3]", "b_2024-01-01.json": "[[1,2,3,4,5],7]", "c_2024-01-01.json": "[[1,2,3,4,5]] xyz",
        "d_2024-01-01.json": '[[1,"2d","0x1p3"," 3.5 ","-1e2"]]', "e_2024-01-01.json": "[[1,2,3,4,5]],[[1,2,3,4,5]]",
    }
    found = files(spark, bodies.items())
    assert {r.coin: (r.reason, r.candle_rows) for r in S.screen_files(found).collect()} == {
        "a": ("not_array", 3), "b": ("not_array", 2), "c": ("not_json", 0), "d": (None, 1), "e": ("not_json", 0)}
    row = S.parse_candles(S.accepted_files(found)).first()
    assert (row.open, row.high, row.low, row.close) == (None, None, 3.5, -100.0)


def test_only_whole_json_values_are_json(spark):
    # Made-up bodies: some hold more than one value, or try to close what they are checked inside of.
    row = "[[1, 2, 3, 4, 5]]"
    bodies = [row, f" {row}\n", f"{row}] xyz", f"{row} xyz", f"{row}, {row}", row + ',"a":1', "1}", '1,"v":2', f"{row}}}", '{"error": "busy"}', "nul", "[[1, 2"]
    found = S.screen_files(files(spark, [(f"c{k:02}_2024-01-01.json", body) for k, body in enumerate(bodies)])).orderBy("file_name").collect()
    assert [r["reason"] for r in found] == [None, None] + ["not_json"] * 7 + ["not_array"] + ["not_json"] * 2


def test_archive_keeps_the_rejects_of_every_date(spark, scratch):
    days = [[("a_2024-01-01.json", "broken"), ("b_2024-01-01.json", "[[1, 2, 3, 4, 5]]")], [("a_2024-01-02.json", "")]]
    for day in [*days, days[1]]:
        snapshot_jobs.add_to_archive(files(spark, day), scratch)
    found = {(r["file_name"], r["reason"]) for r in snapshot_jobs.rejected_files(spark, scratch).collect()}
    assert found == {("a_2024-01-01.json", "not_json"), ("a_2024-01-02.json", "zero_bytes")}
    assert [r["timestamp_ms"] for r in snapshot_jobs.read_archive(spark, scratch).collect()] == [1]


def test_landed_files_of_one_date_are_read_without_opening_others(spark, scratch):
    # Made-up downloads of two dates.
    files = spark.createDataFrame([(f"{c}_2026-01-0{d}.json", "[]", 2, None) for c in "ab" for d in (1, 2)],
                                  "file_name string, body string, size_bytes bigint, landed_at timestamp")
    snapshot_jobs.S.land_snapshots(files, scratch)
    got = snapshot_jobs.read_landed(spark, scratch, dt.date(2026, 1, 2))
    assert sorted(r.file_name for r in got.collect()) == ["a_2026-01-02.json", "b_2026-01-02.json"]
    assert all("snapshot_date=2026-01-02" in path for path in got.inputFiles())
