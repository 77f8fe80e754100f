"""Generate small synthetic input tables with a high proportion of edge cases.

Low-cardinality aircraft, airports and departure times make duplicates and ties common. Dates
cluster around year ends, time block boundaries and a daylight saving time transition. Delays fall
on the delay state thresholds.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from flightlens.operators.timeline import BLOCK_DAYS
from flightlens.schemas import FORECASTS, REPORT_FIELDS, SCHEDULED_FLIGHT_KEYS
from flightlens.sources.datasets import TABLE_SCHEMAS
from flightlens.sources.forecast_csv import DISPLAY_NAMES
from tests.helpers import make_flight, write_table

_EPOCH = date(1970, 1, 1)

# The first day of a time block in the middle of 2018.
BLOCK_BOUNDARY = _EPOCH + timedelta(
    (date(2018, 8, 1) - _EPOCH).days // BLOCK_DAYS * BLOCK_DAYS
)

_ANCHOR_DATES = [
    date(2018, 1, 1),
    date(2018, 3, 11),
    BLOCK_BOUNDARY,
    date(2018, 8, 13),
    date(2019, 1, 1),
]
_DAYS = [
    anchor + timedelta(offset) for anchor in _ANCHOR_DATES for offset in range(-3, 4)
]
_HHMM_TIMES = [0, 1, 5, 230, 359, 400, 905, 1159, 1200, 1700, 2000, 2359, 2400] * 4 + [
    -15,
    1275,
    2401,
]
_DELAYS = [
    -7.0,
    -0.5,
    0.0,
    0.5,
    2.5,
    15.0,
    20.0,
    20.5,
    35.0,
    60.0,
    61.0,
    180.0,
    180.5,
    math.nan,
]
_AIRPORTS = ["AAA"] * 4 + ["BBB", "BBB", "aaa", "CCC ", ""]
_AIRLINES = ["Zeta Air"] * 5 + ['Ñu "Sky", Inc.', "zeta air", ""]
_TAILS = ["UNKNOWN"] * 5 + ["N1", "N1", "N2", "n1", "N1 ", ""]


def _inject_nulls(rng: random.Random, record: dict, columns) -> dict:
    return record | {name: None for name in columns if rng.random() < 0.015}


def _random_flight(rng: random.Random, flight_id: int) -> dict:
    delay = rng.choice(_DELAYS)
    report = make_flight(
        flight_id,
        f"{rng.choice(_DAYS)} {rng.randrange(6, 10):02d}:00",
        airline=rng.choice(_AIRLINES),
        marketing_airline_network=rng.choice(["ZA", "za", "ÑU", ""]),
        tail_number=rng.choice(_TAILS),
        origin=rng.choice(_AIRPORTS),
        dest=rng.choice(_AIRPORTS),
        crs_dep_time=rng.choice(_HHMM_TIMES),
        crs_arr_time=rng.choice([59, 100, 1730]),
        cancelled=rng.random() < 0.1,
        diverted=rng.random() < 0.05,
        dep_delay=delay,
        dep_delay_minutes=(
            max(delay, 0.0) if rng.random() < 0.95 else rng.choice(_DELAYS)
        ),
        arr_delay_minutes=rng.choice(_DELAYS[2:]),
        taxi_out=float(rng.randrange(5, 40)),
        distance_miles=rng.choice([120.0, 500.0, 2400.0] * 5 + [math.nan]),
    )
    if rng.random() < 0.03:
        report[rng.choice(["flight_year", "flight_month", "day_of_week"])] += 1
    return _inject_nulls(rng, report, REPORT_FIELDS)


def _random_forecast(rng: random.Random, report: dict) -> dict:
    forecast = {name: report[name] for name in SCHEDULED_FLIGHT_KEYS}
    forecast |= {
        name: rng.choice(_DELAYS) for name in FORECASTS.names if name not in forecast
    }
    return _inject_nulls(rng, forecast, FORECASTS.names)


def _random_update(rng: random.Random, update_id: int, flight_count: int) -> dict:
    flight_id = rng.choice([7, rng.randrange(100), rng.randrange(flight_count + 300)])
    withdrawn = rng.choice([False] * 5 + [True, None])
    revised_at = datetime(2018, 3, 11, rng.randrange(5), 30)
    message = {"update_id": update_id, "revised_at": revised_at, "withdrawn": withdrawn}
    has_payload = not withdrawn or rng.random() < 0.3
    return message | (
        _random_flight(rng, flight_id) if has_payload else {"flight_id": flight_id}
    )


def _random_import(rng: random.Random, import_id: int) -> dict:
    report = _random_flight(rng, import_id)
    row = {
        name: None if report[name] is None else str(report[name])
        for name in REPORT_FIELDS
    }
    if report["flight_date"] and rng.random() < 0.3:
        row["flight_date"] = (
            f"{(report['flight_date'] - _EPOCH).days * 86400 + 86399}000"
        )
    corrupt_col = rng.choice([*REPORT_FIELDS, "flight_date"])
    row[corrupt_col] = rng.choice(
        ["", " 12 ", "0905.0", "1.5", "1e3", "NA", "2018-02-30", "9" * 25]
    )
    return row | {
        "import_id": import_id,
        "source_file": rng.choice(["legs_a", "legs_b"]),
    }


def _random_forecast_line(rng: random.Random, line_id: int, forecast: dict) -> dict:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator="", quoting=quoting)
    writer.writerow(map(forecast.get, FORECASTS.names))
    line = buffer.getvalue()
    malformed_lines = [
        None,
        "",
        line[:30],
        f"{line},1",
        ",".join(DISPLAY_NAMES.values()),
    ]
    line = rng.choice(malformed_lines) if rng.random() < 0.1 else line
    return {"line_id": line_id, "file_name": "download.csv", "line_text": line}


def _random_request(rng: random.Random, request_id: int) -> dict:
    search = {
        "travel_date": rng.choice(_DAYS),
        "origin": rng.choice(_AIRPORTS),
        "dest": rng.choice(_AIRPORTS),
        "daypart": rng.choice([None, None, "Morning", "Evening", "Night", "night"]),
    }
    return {"request_id": request_id} | _inject_nulls(rng, search, list(search))


def write_edge_case_tables(
    data_dir: Path, flight_count: int = 2400, seed: int = 1
) -> str:
    """Write all input tables with edge-case data and return the data directory."""
    rng = random.Random(seed)
    flights = [_random_flight(rng, flight_id) for flight_id in range(flight_count)]
    forecasts = [
        _random_forecast(rng, rng.choice(flights)) for _ in range(flight_count // 2)
    ]
    updates = [_random_update(rng, update_id, flight_count) for update_id in range(400)]
    updates = rng.sample(updates + updates[:60], 460)
    tables = {
        "flight_records": rng.sample(flights, flight_count),
        "flight_forecasts": forecasts + forecasts[:50],
        "flight_updates": updates,
        "flight_imports": [_random_import(rng, import_id) for import_id in range(600)],
        "forecast_lines": [
            _random_forecast_line(rng, *indexed_forecast)
            for indexed_forecast in enumerate(forecasts[:400])
        ],
        "trip_requests": [
            _random_request(rng, request_id) for request_id in range(300)
        ],
        "airports": [
            {
                "airport_code": "AAA",
                "airport_id": 1,
                "airport_name": "Alpha",
                "latitude": 1.5,
            },
            {"airport_code": "ZZZ", "airport_id": 9, "airport_name": "Unused"},
        ],
    }
    for name, records in tables.items():
        write_table(data_dir, name, records)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write all input tables with no rows and return the data directory."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)
