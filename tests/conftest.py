import os
import tempfile

import duckdb
import pytest

from mealpath.session import build_session

TABLES = ["food_orders", "order_lines", "deliveries", "order_events", "cart_entries", "feedback",
          "app_users", "agents", "menu_items", "menu_categories", "diet_preferences", "item_diets", "order_notes"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="mealpath-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mealpath-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return _odd_dir()


def _odd_dir():
    base = os.environ["TEST_DATA_DIR"].rstrip("/")
    cand = os.path.join(base, "odd")
    return cand if os.path.isdir(cand) else os.path.join(os.path.dirname(base), "odd")


def duck_for(path: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    return duck_for(odd_root)
