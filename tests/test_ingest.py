"""Tests for the cost of ingesting a batch of late-arriving taps."""

from __future__ import annotations

from deskledger.operators.local_time import localize
from deskledger.streaming.ingest import TapIngest
from tests import builders as make
from tests.builders import at, tap


def test_late_taps_are_deduplicated_against_matching_taps_only(
    spark, store, as_if_huge
):
    sources = make.sources(spark, {"estate_floor": [make.floor()]})
    job = TapIngest(store.path("feed"), store, sources)
    on_time_taps = [tap(f"b{i}", at(0, "09:00")) for i in range(50)]
    late_df = make.create_dataframe(
        spark,
        "badge_taps",
        [on_time_taps[7], on_time_taps[7], tap("ann", at(0, "10:00"))],
    )
    job.apply(make.create_dataframe(spark, "badge_taps", on_time_taps), 0)
    accepted_df = job._accepted_before(localize(late_df, sources["estate_floor"]), 1)
    assert [row.emp_id for row in accepted_df.collect()] == ["b7"]
    job.apply(late_df, 1)
    assert sorted(row[1:] for row in job.current().collect()) == [
        ("accepted", 51),
        ("repeat", 2),
    ]
