"""Alerts from a stream equal a plain search over all records, whatever order the records arrive in."""

import datetime
import random

from termwise.streaming import absences

COLUMNS = ("AttendanceID long, StudentID long, CourseID string, Date string, AttendanceStatus string, "
           "RecordedAt timestamp")
AT = datetime.datetime(2024, 7, 1)


def _plain_alerts(records):
    days = {}
    for _, student, _, date, status, _ in records:
        if student is not None and status in ("Present", "Absent") and date != "2024-02-30":
            day = datetime.date.fromisoformat(date)
            term = "Spring" if day.month < 5 else "Summer"
            attended = days.setdefault((student, "C1", day.year, term), {})
            attended[day] = attended.get(day, False) or status == "Present"
    alerts = set()
    for key, attended in days.items():
        run = []
        for day in sorted(attended):
            run = [] if attended[day] else run + [day]
            if len(run) == 3:
                alerts.add((*key, run[0], day))
    return alerts


def _deliver(spark, tmp_path, name, deliveries):
    table = str(tmp_path / name / "table")
    for number, rows in enumerate(deliveries):
        arrived = spark.createDataFrame(rows, COLUMNS).coalesce(1)
        arrived.write.parquet(str(tmp_path / name / "landing" / f"a-{number}"))
        absences.start_absence_alert_stream(spark, str(tmp_path / name / "landing" / "*"), arrived.schema, table,
                                            str(tmp_path / name / "checkpoint")).awaitTermination()
    return table


def test_every_order_of_arrival_gives_the_alerts_of_a_plain_search(spark, tmp_path):
    draw = random.Random(4)
    # Made-up sessions: several a day, across the end of a term, some invalid.
    records = [(i, draw.choice([1, 2, 3, 4, None]), draw.choice(["C1", " c1 "]), f"2024-0{draw.choice([4, 5])}-{draw.randint(1, 28):02d}",
                draw.choice(["Absent"] * 4 + ["Present", "Late"]), AT) for i in range(160)]
    records += records[:20] + [(900, 1, "C1", "2024-02-30", "Absent", AT)]
    expected = _plain_alerts(records)
    assert len(expected) > 8
    for name in ("one", "other"):
        draw.shuffle(records)
        table = _deliver(spark, tmp_path, name, [records[:70], records[70:]])
        assert sorted(map(tuple, absences.read_absence_alerts(spark, table).collect())) == sorted(expected)


def test_a_late_attended_day_withdraws_its_alert(spark, tmp_path):
    def session(number, day, status):
        return (number, 7, "C1", f"2024-03-{day:02d}", status, AT)

    missed = [session(day, day, "Absent") for day in (1, 2, 3, 5, 6)]
    table = _deliver(spark, tmp_path, "late", [missed[:2], missed[2:], [session(9, 2, "Present")], [session(10, 2, "Present")]])
    day = lambda number: datetime.date(2024, 3, number)
    key = (7, "C1", 2024, "Spring")
    assert [tuple(r) for r in absences.read_absence_alerts(spark, table).collect()] == [(*key, day(3), day(6))]
    changes = sorted(map(tuple, absences.read_alert_changes(spark, table).collect()))
    assert changes == [(1, "raised", *key, day(1), day(3)), (2, "raised", *key, day(3), day(6)), (2, "withdrawn", *key, day(1), day(3))]
    assert absences.read_alert_changes(spark, table, after_batch=2).isEmpty()
