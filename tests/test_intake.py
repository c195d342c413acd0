"""Delivered CSV files are loaded once, however often and wherever they come."""

from __future__ import annotations

import os
import tempfile

from crashframe.streaming import intake

#: Made-up report files: quoted fields, a short, a long and a blank line, other column orders, no data.
FILES = {
    "a.csv": ['ID,Severity,Start_Time,State,City', 'A-1,2,2020-01-01 05:00:00,ca,"Los, Angeles"', "A-2,3,2020-01-01 05:00:00", " ", "A-3,2,2020-02-01 05:00:00,CA,Fresno,extra"],
    "b.csv": ["", "City,State,id,start_time,Severity", "Reno,NV,A-4,2021-02-03 06:00:00,4", "Reno,NV,A-4,2021-02-03 06:00:00,4"],
    "c.csv": ["ID,Severity,Start_Time,State,City"],
}


def _deliver(base: str, folder: str, names: list[str]) -> None:
    os.makedirs(f"{base}/{folder}", exist_ok=True)
    for name in names:
        with open(f"{base}/{folder}/{name}", "w") as file:
            file.write("\n".join(FILES[name]) + "\n")


def test_files_are_loaded_once(spark):
    base = tempfile.mkdtemp(prefix="intake-")
    _deliver(base, "in/monday", ["a.csv"])
    intake.take_in(spark, f"{base}/in", f"{base}/table", f"{base}/checkpoint")
    _deliver(base, "in/tuesday", ["a.csv", "b.csv", "c.csv"])
    _deliver(base, "in/wednesday", ["b.csv"])
    for _ in range(2):
        intake.take_in(spark, f"{base}/in", f"{base}/table", f"{base}/checkpoint")
    log = sorted(map(tuple, intake.read_log(spark, f"{base}/table").collect()))
    assert log == [("a.csv", 3, 1, 1, 2), ("b.csv", 2, 0, 0, 2), ("c.csv", 0, 0, 0, 0)]
    assert sorted((r.id, r.city) for r in intake.read_reports(spark, f"{base}/table").collect()) == [
        ("A-1", "Los, Angeles"), ("A-2", None), ("A-3", "Fresno"), ("A-4", "Reno"), ("A-4", "Reno")]
    assert sorted((r.file_name, r.kind) for r in intake.read_malformed(spark, f"{base}/table").collect()) == [("a.csv", "long"), ("a.csv", "short")]
