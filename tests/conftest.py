import os
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLE_NAMES = [
    "airports", "aircrafts", "routes", "flightschedule", "passengers", "reservations",
    "reservation_passengers", "dentists", "treatments", "dentist_specialties", "appointments",
    "appointment_treatments", "patients", "patient_payments",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import build_local_session

    s = build_local_session(cores=8, shuffle_partitions=8, app="ledgerline-tests")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_for(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
