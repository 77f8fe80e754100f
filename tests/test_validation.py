"""Validation builds both output tables from files, which Spark reads in bounded input splits."""

from flightlens.plans import inspection
from flightlens.plans.outputs import JobOutputs
from tests.helpers import make_flight, get_physical_plan, values, write_table


def test_validated_flights_are_not_cached_on_executors(spark, tmp_path, monkeypatch):
    plans, original_store = [], JobOutputs.store

    def store_spy(outputs, name, df):
        plans.append(get_physical_plan(df))
        return original_store(outputs, name, df)

    monkeypatch.setattr(JobOutputs, "store", store_spy)
    data_dir = write_table(tmp_path, "flight_records", [make_flight(1), make_flight(2)])
    violations_df = inspection.validate_flights(spark, data_dir, tmp_path)
    assert len(plans) == 2 and not any("InMemoryTableScan" in plan for plan in plans)
    assert values(violations_df, "flight_id", "rule_name") == [(2, "repeated_flight")]
    assert values(JobOutputs(spark, tmp_path).read("sound_flights"), "flight_id") == [1]
