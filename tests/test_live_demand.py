"""Test that streaming desk demand processes only attended employee-days."""

from __future__ import annotations

from deskledger.operators import labels
from deskledger.streaming.attendance import LiveUnitDemand
from tests import builders as make
from tests.builders import day
from tests.test_streaming import write_feed_file


def test_only_attended_days_are_labelled(spark, store, tmp_path, monkeypatch):
    labelled_row_counts = []

    def first_pass_spy(days_df, rules, original_first_pass=labels.first_pass):
        labelled_row_counts.append(days_df.count())
        return original_first_pass(days_df, rules)

    monkeypatch.setattr(labels, "first_pass", first_pass_spy)
    tables = make.small_estate() | {"leave_requests": [make.leave("bo", 11, 11)]}
    job = LiveUnitDemand(str(tmp_path / "feed"), store, make.sources(spark, tables))
    write_feed_file(
        job, "badge_taps", make.visits("ann", [0, 11]) + make.visits("bo", [0, 11])
    )
    job.catch_up()
    daily_demand = job.current().select("local_date", "desks_consumed").collect()
    assert sorted(daily_demand) == [(day(0), 2), (day(11), 1)]
    assert labelled_row_counts == [4]
