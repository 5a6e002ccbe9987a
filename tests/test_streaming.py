import os

import pytest

from shelfwise.operators import cleaning
from shelfwise.streaming import order_lines as so
from tests import helpers as h


def test_stream_matches_batch_across_files_and_restart(spark, scratch):
    products = cleaning.clean_products(h.simple_catalogue(spark))
    first = [
        h.line("O1", "C1", "2024-03-01 10:00:00", "PRD-1"),
        h.line("O1", "C1", "2024-03-01 10:00:00", "PRD-2"),
        h.line("O2", "C2", "N/A", "PRD-1"),
    ]
    second = [
        h.line("O1", "C1", "2024-03-01 10:00:00", "PRD-1"),  # re-sent line
        h.line("O3", "C2", "2024-01-15 08:00:00", "PRD-3", status="Returned"),  # late line
    ]
    landing = os.path.join(scratch, "landing")
    run = so.StreamRun(os.path.join(scratch, "ck"), os.path.join(scratch, "clean"), os.path.join(scratch, "bad"))
    h.lines(spark, first).write.parquet(os.path.join(landing, "a"))
    so.start_clean_order_lines(spark, os.path.join(landing, "*"), products, run).awaitTermination()
    h.lines(spark, second).write.parquet(os.path.join(landing, "b"))
    so.start_clean_order_lines(spark, os.path.join(landing, "*"), products, run).awaitTermination()
    streamed = so.read_appended(spark, run.output)
    batch = cleaning.clean_order_lines(h.lines(spark, first + second), products).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert so.read_appended(spark, run.quarantine).count() == 1
    assert not os.path.exists(os.path.join(run.checkpoint, "state"))  # lines seen are not held in memory


def test_rows_seen_are_remembered_over_merges_and_replays(spark, scratch, monkeypatch):
    monkeypatch.setattr(so, "MERGE_EVERY", 2)

    def new(batch_id, values):
        rows = so.first_seen(spark.createDataFrame([(v,) for v in values], "v string"), scratch, batch_id)
        found = sorted((r["v"] for r in rows.collect()), key=str)
        rows.unpersist()
        return found

    assert new(0, ["a", "a", None]) == [None, "a"]
    assert new(1, ["a", "b"]) == ["b"]
    assert new(2, [None, "c"]) == ["c"]
    assert new(3, ["d", "a", "b"]) == ["d"]
    assert new(3, ["d", "a", "b"]) == ["d"]  # replayed after a failure
    assert new(4, ["a", "b", "c", "d", None, "e"]) == ["e"]


@pytest.mark.parametrize("kind", list(so.AGGREGATES))
def test_aggregates_follow_late_and_resent_lines(spark, scratch, kind):
    products = cleaning.clean_products(h.simple_catalogue(spark))
    waves = [
        [h.line("O1", "C1", "2024-03-01 10:00:00", "PRD-1"), h.line("O2", "C2", "2024-03-02 09:00:00", "PRD-2")],
        [
            h.line("O1", "C1", "2024-03-01 10:00:00", "PRD-1"),  # re-sent
            h.line("O1", "C1", "2024-03-01 10:00:00", "PRD-3"),
            h.line("O3", "C1", "2024-01-15 08:00:00", "PRD-2"),  # late
        ],
        [h.line("O4", "C2", "2024-03-02 11:00:00", "PRD-1", status="Returned")],
    ]
    landing, run = os.path.join(scratch, "landing"), so.StreamRun(os.path.join(scratch, "state"), os.path.join(scratch, "out"))
    for number, wave in enumerate(waves):
        h.lines(spark, wave).coalesce(1).write.parquet(os.path.join(landing, str(number)))
        so.start_aggregate(spark, kind, os.path.join(landing, "*"), products, run).awaitTermination()
        if number == 1:
            so.compact_aggregate(spark, run.output, kind)
    assert not os.path.exists(os.path.join(run.checkpoint, "state"))  # nor are keys held in memory
    found = {r[0]: r.asDict() for r in so.read_aggregate(spark, run.output, kind).collect()}
    if kind == "daily_revenue":
        days = {str(day): (r["completed_lines"], r["completed_orders"], str(r["net_revenue"])) for day, r in found.items()}
        assert days == {"2024-03-01": (2, 1, "20.00"), "2024-03-02": (1, 1, "10.00"), "2024-01-15": (1, 1, "10.00")}
    elif kind == "customer_activity":
        assert {k: (r["completed_orders"], str(r["completed_net_revenue"])) for k, r in found.items()} == {
            "C1": (2, "30.00"),
            "C2": (1, "10.00"),
        }
        assert str(found["C2"]["last_order_at"]) == "2024-03-02 11:00:00"
        assert str(found["C2"]["last_completed_at"]) == "2024-03-02 09:00:00"
    else:
        assert {k: r["line_count"] for k, r in found.items()} == {"O1": 2, "O2": 1, "O3": 1, "O4": 1}
