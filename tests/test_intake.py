"""Landed files are loaded once, archived, or set aside when damaged."""

import gzip
import json
import os

import pytest

from lakecraft.streaming.intake import Intake, is_whole_gzip


def packed(*ids):
    # Made-up readings.
    lines = [json.dumps({"reading_id": i, "user_id": i, "num_steps": f" {i}0 ", "timestamp": "2024-01-02 03:04:05"}) for i in ids]
    return gzip.compress("\n".join(lines).encode())


def test_whole_and_cut_files():
    whole = packed(*range(3000))
    assert is_whole_gzip(whole) and is_whole_gzip(whole + packed(1)) and is_whole_gzip(gzip.compress(b""))
    assert not any(is_whole_gzip(c) for c in (whole[:len(whole) // 2], whole[:-1], whole + b"x", b"", b"plain", whole[:200] + b"?" + whole[201:]))


def test_files_are_taken_in_once(spark, tmp_path, monkeypatch):
    landing, store = tmp_path / "landing", tmp_path / "store"
    landing.mkdir()
    intake = Intake(spark, str(landing), str(store), "iot.intake_test")

    def land(name, content, modified=None):
        (landing / name).write_bytes(content)
        if modified:
            os.utime(landing / name, (modified, modified))

    def state():
        files = {r.landed_file: (r.status, r.rows_loaded) for r in intake.report().collect()}
        assert len(files) == intake.report().count() and not [f for f in os.listdir(landing) if not f.startswith(".")]
        return files, sorted(r.num_steps for r in spark.table("iot.intake_test").collect())

    land("a+b c.json.gz", packed(1, 2))
    land("bad.json.gz", packed(*range(500))[:700])
    intake.run()
    first = {"a+b c.json.gz": ("loaded", 2), "bad.json.gz": ("damaged", 0)}
    assert state() == (first, [10, 20])
    intake.run()
    assert state() == (first, [10, 20])

    # A file older than all loaded ones; and the run is cut off after the rows were written and one file was moved.
    land("late.json.gz", packed(3), modified=1)
    land("more.json.gz", packed(4))
    move, moved = intake._move, []

    def fail_second(*args):
        if moved:
            raise OSError("cut off")
        moved.append(move(*args))

    monkeypatch.setattr(intake, "_move", fail_second)
    with pytest.raises(Exception, match="cut off"):
        intake.run()
    again = Intake(spark, str(landing), str(store), "iot.intake_test")
    again.run()
    assert state() == (first | {"late.json.gz": ("loaded", 1), "more.json.gz": ("loaded", 1)}, [10, 20, 30, 40])
    kept = {p.name for folder in ("archive", "quarantine") for p in (store / folder).rglob("*.gz") if not p.name.startswith(".")}
    assert kept == {"a+b c.json.gz", "bad.json.gz", "late.json.gz", "more.json.gz"}
