"""Sentence cycles and emergency alerts equal plain Python versions; all sentences and messages are made up."""

import datetime as dt
import json
import random
from tripwise.streaming.emergencies import emergency_alerts

START = dt.datetime(2019, 5, 1, 23, 58)


def _line(body):
    check = 0
    for c in body:
        check ^= ord(c)
    return f"${body}*{check:02X}"


def test_alerts_for_any_order_of_arrival(spark, tmp_path):
    rng = random.Random(5)
    presses = [(rng.choice("abc"), START + dt.timedelta(milliseconds=rng.randrange(0, 200_000, 50)), rng.choice([True, "true", False, None])) for _ in range(900)]
    rows = [(f"fleet/{camera}/gps", at, json.dumps({"emergencyCall": pressed})) for camera, at, pressed in presses] + [("fleet/a/gps", START, '{"emergencyCall": true')]
    base, run = f"file://{tmp_path}", f"{tmp_path}/run"
    for upto in (400, 901):  # the second run goes on from the checkpoint
        part = rows[:400] if upto == 400 else rows[400:]
        spark.createDataFrame(part, "topic string, received_at timestamp, payload string").coalesce(1).write.mode("append").parquet(f"{base}/sensor_messages.parquet")
        expected, last = set(), {}
        for camera, at in sorted((camera, at) for camera, at, pressed in presses[:upto] if pressed):
            if camera not in last or at - last[camera] >= dt.timedelta(seconds=1):
                last[camera] = at
                expected.add((camera, at))
        found = [tuple(r) for r in emergency_alerts(spark, base, run_dir=run).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
