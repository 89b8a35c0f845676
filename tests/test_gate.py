"""The order gate: late items and orders meet, orphans wait, and repeated batches change nothing."""

import datetime as dt

from tillroll.sources import raw_schema
from tillroll.streaming.gate import admit, admitted_items, admitted_orders

AT = dt.datetime(2024, 1, 1)


def test_orders_and_items_are_admitted_together_whichever_comes_first(spark, tmp_path):
    folder = str(tmp_path / "gate")
    orders = lambda *ids: spark.createDataFrame([(i, "c", "s", 1, 1, 2, AT) for i in ids], raw_schema("raw_orders"))
    items = lambda *ids: spark.createDataFrame([(i, o, "sku") for i, o in ids], raw_schema("raw_items"))
    batches = [
        (orders("o1", "o2", "o2"), items(("i1", "o1"), ("i2", "o3"), ("i9", "nowhere"))),
        (orders("o1", "o3"), items(("i3", "o1"))),
        (orders(), items()),
        (orders("o4", "o2"), items(("i4", "o2"), ("i5", "O4"))),
    ]
    expected = [({"o1"}, {"i1"}), ({"o1", "o3"}, {"i1", "i2", "i3"}), ({"o1", "o3"}, {"i1", "i2", "i3"}), ({"o1", "o2", "o3"}, {"i1", "i2", "i3", "i4"})]
    for number, (batch, want) in enumerate(zip(batches, expected)):
        # The second time is a repetition after a failure.
        for _ in range(2):
            admit(spark, *batch, folder, number)
            got = [sorted(r.id for r in table(spark, folder).collect()) for table in (admitted_orders, admitted_items)]
            assert got == [sorted(ids) for ids in want]
    waiting = lambda table: {r.id for r in spark.read.parquet(f"{folder}/waiting_{table}/turn=1").collect()}
    assert waiting("orders") == {"o4"} and waiting("items") == {"i9", "i5"}
