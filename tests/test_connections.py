"""Test missed connections at a hub airport against an all-pairs reference query."""

import random
from datetime import datetime, timedelta

from flightlens.plans import links, links_sql
from tests.helpers import assert_same_rows, make_flight, sql, write_table
from tests.workloads import settings, count_shuffled_rows


def test_hub_counts_are_exact_without_shuffling_a_row_per_band(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2018, 3, 1)
    reports = [
        make_flight(
            flight_id,
            str(start + timedelta(minutes=rng.randrange(3 * 1440))),
            tail_number=f"N{flight_id}",
            airline=rng.choice("XXXY"),
            origin=rng.choice(["AAA", "AAA", "BBB", None]),
            dest=rng.choice(["AAA", "AAA", "CCC"]),
            crs_arr_time=rng.randrange(24) * 100 + rng.randrange(60),
            dep_delay=rng.choice(
                [None, 0.0, 2000.0, *[rng.randrange(-40, 200) / 2] * 5]
            ),
            arr_delay_minutes=rng.choice(
                [None, 0.0, 2000.0, *[rng.randrange(500) / 2] * 5]
            ),
        )
        for flight_id in range(2000)
    ]
    data_dir = write_table(tmp_path, "flight_records", reports)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        result_df = links.missed_connections(spark, data_dir)
        assert count_shuffled_rows(result_df) < 4 * len(reports)
        assert_same_rows(result_df, sql(data_dir, links_sql.MISSED_CONNECTIONS))
