"""Tests that scorecard models share materialized inputs and train concurrently."""

from __future__ import annotations

from threading import Barrier

from deskledger.learning import absences, allocations, bookings, forecast, training
from deskledger.queries.models import model_scorecard
from tests import builders as make

TASK_MODULES = {
    "learn_absence_cause": absences,
    "learn_excess_cause": allocations,
    "learn_required_desks": allocations,
    "forecast_unit_demand": forecast,
    "predict_unused_bookings": bookings,
}


def test_models_do_not_recompute_visits_or_demand(spark, tmp_path, monkeypatch):
    start_barrier = Barrier(len(TASK_MODULES), timeout=60)

    def fake_train(estate, *truth_dfs):
        for shared_df in (estate.history.visits, estate.desk_use, estate.units):
            assert shared_df.inputFiles() == []
        start_barrier.wait()
        return training.TrainingResult(
            estate.units, training.ModelQuality("any", "accuracy", 1, 1.0, 0.5)
        )

    for name, module in TASK_MODULES.items():
        monkeypatch.setattr(module, name, fake_train)
    tables = make.small_estate() | {"allocation_truth": [], "employee_day_truth": []}
    assert (
        model_scorecard(spark, make.write_tables(tmp_path / "input", tables)).count()
        == 5
    )
