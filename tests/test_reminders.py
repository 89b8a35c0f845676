"""Cart reminders: late and replayed events, checkouts inside the wait, and any number of batches."""

import datetime as dt

from tillroll.sources import raw_schema
from tillroll.staging import stage
from tillroll.streaming.reminders import read_reminders, run_cart_reminders

T0 = dt.datetime(2024, 3, 1, 20)
H = dt.timedelta(hours=1)
MICRO = dt.timedelta(microseconds=1)


def test_decisions_do_not_depend_on_batches(spark, tmp_path):
    # (session, hours after T0, product): a batch each; "late" gets its first product after its last one.
    events = [
        [("plain", 0, "p"), ("plain", 0, "p"), ("late", 30, "p"), ("guest", 0, "p"), ("bought", 0, "p"), ("left", 0, ""), ("unknown", 0, "p")],
        [("plain", 2, "q"), ("late", 5, "P"), ("edge", 0, "p"), ("after", 0, "p"), ("young", 0, "p"), ("gone", 0, "p")],
        [("plain", 0, "p"), ("days", 0, "p"), ("days", 100, "p")],
    ]
    owners = {"plain": "a", "late": "b", "guest": "", "bought": "c", "left": "d", "edge": "e", "after": "f", "young": "g", "gone": "h", "days": "i"}
    sessions = spark.createDataFrame(list(owners.items()), "session_id string, customer_id string")
    starts = [("b", T0 + 6 * H), ("c", T0), ("d", T0 - MICRO), ("e", T0 + 24 * H), ("f", T0 + 24 * H + MICRO), ("i", T0 + 60 * H), (None, T0), ("", T0)]
    checkouts = spark.createDataFrame(starts, "customer_id string, started_at timestamp_ntz")
    marketing = spark.createDataFrame(
        [("h", "unsubscribed", T0 + 24 * H), ("a", "unsubscribed", T0 + 26 * H + MICRO), ("a", "clicked", T0)],
        "customer_id string, event_type string, occurred_at timestamp_ntz",
    )
    want = {("plain", "a", T0 + 2 * H, T0 + 26 * H, 2), ("left", "d", T0, T0 + 24 * H, 0), ("after", "f", T0, T0 + 24 * H, 1), ("young", "g", T0, T0 + 24 * H, 1)}
    raw = raw_schema("raw_web_events")

    def land(rows, folder):
        made = [(f"{s}{h}{p}", s, p, "add_to_cart", "", "", T0 + h * H) for s, h, p in rows]
        spark.createDataFrame(made, raw).write.mode("append").parquet(folder)

    def run(name, batches, as_of=T0 + 1000 * H):
        folder, table = str(tmp_path / name / "landing"), str(tmp_path / name / "reminders")
        for rows in batches:
            land(rows, folder)
            stream = stage(spark.readStream.schema(raw).parquet(folder), "stg_web_events")
            run_cart_reminders(stream, sessions, checkouts, marketing, as_of, table, str(tmp_path / name / "checkpoint"))
        return [tuple(r) for r in read_reminders(spark, table).collect()]

    for name, batches in {"one": [sum(events, [])], "three": events, "backwards": events[::-1]}.items():
        got = run(name, batches)
        assert set(got) == want and len(got) == len(want), name
    assert run("early", [events[1]], as_of=T0 + 24 * H - MICRO) == []
