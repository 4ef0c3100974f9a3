"""End-to-end query tests on input directories with small synthetic or empty tables."""

from __future__ import annotations

import pytest

from deskledger import Estate
from deskledger.queries.catalogue import QUERIES
from deskledger.queries.grading import top_city_comparison
from tests import builders as make


def audited_allocation(city: str, excess: int) -> dict:
    truth = {
        "truth_required_workstations": 10 - excess,
        "truth_excess_workstations": excess,
    }
    return make.allocation(
        city=city, workplace_code=city, truth_excess_cause="O6", **truth
    )


def test_cities_are_ranked_by_audited_excess_and_then_by_name(spark, tmp_path):
    """Alder uses 3 and 2 of 10 desks on Mondays, so needs ceil((2.5 + 1.28 * 0.71) * 1.1) = 4."""
    audits = [
        audited_allocation("Elm", 0),
        audited_allocation("Birch", 8),
        audited_allocation("Cedar", 0),
        audited_allocation("Alder", 8),
    ]
    input_dir = make.write_tables(
        tmp_path, make.small_estate() | {"allocation_truth": audits}
    )
    assert sorted(top_city_comparison(spark, input_dir, count=3).collect()) == [
        (1, "Alder", 8, 6, -0.25),
        (2, "Birch", 8, 0, -1.0),
        (3, "Cedar", 0, 0, None),
    ]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return make.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def empty_estate(spark, empty_dir):
    return Estate.open(spark, empty_dir)
