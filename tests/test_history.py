"""Date partitions, booking revisions and the summary cube on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from pathlib import Path

import pytest

from tidyload.operators.reports import appointment_summary_cube

APPOINTMENTS = "booking_id bigint, patient_id bigint, doctor_id int, booking_date date, status string"
SHEET = "_src_file string, _src_row bigint, booking_id string, patient_id string, doctor_id string, booking_date string, status string"


def day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def plain_revisions(rows):
    out = []
    valid = sorted({r for r in rows if r[3] != "x"}, key=lambda r: (r[2], r[0], r[1]))
    names = ("patient_id", "doctor_id", "booking_date", "status")
    previous, last = None, {}
    for file, row, booking, *values in valid:
        changed = ",".join(n for n, a, b in zip(names, values, previous[1] if previous else ()) if a != b)
        if not previous or previous[0] != booking:
            last[booking] = 1
            out.append([int(booking), 1, *values, None, file, row])
        elif changed:
            last[booking] += 1
            out.append([int(booking), last[booking], *values, changed, file, row])
        previous = booking, values
    return {(b, n, int(p), int(d), dt.date.fromisoformat(at), s, c, n == last[str(b)], f, r) for b, n, p, d, at, s, c, f, r in out}


def test_summary_cube_by_hand(spark):
    rows = [
        (1, 34, 7, dt.date(2025, 1, 5), "confirmed"), (2, 34, 7, dt.date(2025, 1, 5), "cancelled"),
        (3, 35, 8, dt.date(2025, 1, 9), "cancelled"), (4, 34, 8, dt.date(2200, 2, 1), "confirmed"),
    ]
    cube = {tuple(r)[:3]: tuple(r)[3:] for r in appointment_summary_cube(spark.createDataFrame(rows, APPOINTMENTS)).collect()}
    january, later = dt.date(2025, 1, 1), dt.date(2200, 2, 1)
    assert cube == {
        (january, 7, "new"): (1, 0, 1), (january, 7, "returning"): (0, 1, 1), (january, 8, "new"): (0, 1, 1), (later, 8, "returning"): (1, 0, 1),
        (january, 7, None): (1, 1, 1), (january, 8, None): (0, 1, 1), (later, 8, None): (1, 0, 1),
        (january, None, "new"): (1, 1, 2), (january, None, "returning"): (0, 1, 1), (later, None, "returning"): (1, 0, 1),
        (None, 7, "new"): (1, 0, 1), (None, 7, "returning"): (0, 1, 1), (None, 8, "new"): (0, 1, 1), (None, 8, "returning"): (1, 0, 1),
        (january, None, None): (1, 2, 2), (later, None, None): (1, 0, 1), (None, 7, None): (1, 1, 1), (None, 8, None): (1, 1, 2),
        (None, None, "new"): (1, 1, 2), (None, None, "returning"): (1, 1, 1), (None, None, None): (2, 2, 2),
    }


def test_the_summary_cube_does_not_multiply_the_appointments(spark, capsys):
    rows = spark.sql("select 1L booking_id, 34L patient_id, 7 doctor_id, date'2025-10-21' booking_date, 'confirmed' status")
    cube = appointment_summary_cube(rows)
    cube.explain()
    assert "Expand" not in capsys.readouterr().out
    assert cube.count() == 8
    assert appointment_summary_cube(rows.limit(0)).count() == 0
