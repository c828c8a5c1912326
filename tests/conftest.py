import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from blockweir.session import build_session
from tests.support import Dataset

STARTUP_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="a folder in TEST_DATA_DIR to check the queries on, or built-SEED for made-up odd tables; repeatable",
    )


def dataset_names(config) -> list[str]:
    provided_names = [
        "sf0.01",
        *(folder.name for folder in Path(os.environ["TEST_DATA_DIR"]).glob("odd")),
    ]
    return config.getoption("--tables") or [*provided_names, "built-1"]


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize("dataset", dataset_names(metafunc.config), indirect=True)


def runs_ahead(item) -> bool:
    """Return whether a test is marked to run concurrently and needs no fixtures other than spark and tmp_path."""
    available_args = {
        "spark",
        "tmp_path",
        *getattr(getattr(item, "callspec", None), "params", ()),
    }
    return (
        bool(item.get_closest_marker("overlapping"))
        and "dataset" not in available_args
        and get_argument_names(item) <= available_args
    )


def get_argument_names(item) -> set[str]:
    return set(inspect.signature(item.obj).parameters)


def pytest_collection_modifyitems(items):
    """Order tests so that background tests are awaited late, followed by tests that monkeypatch the library."""
    items.sort(
        key=lambda item: (
            "monkeypatch" in item.fixturenames,
            runs_ahead(item),
            "dataset" in item.fixturenames,
        )
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if STARTUP_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[STARTUP_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def overlapping_tests(request, tmp_path_factory):
    """Run eligible tests concurrently. Small Spark jobs mostly plan and wait, so several take little longer than one."""
    pool = ThreadPoolExecutor(3)
    for item in filter(runs_ahead, request.session.items):
        available_args = {
            "spark": request.getfixturevalue("spark").newSession(),
            "tmp_path": tmp_path_factory.mktemp("ahead"),
        }
        available_args |= item.callspec.params if hasattr(item, "callspec") else {}
        item.stash[STARTUP_FUTURE_KEY] = pool.submit(
            item.obj,
            **{name: available_args[name] for name in get_argument_names(item)}
        )
    yield
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("blockweir-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def disordered_dataset(spark):
    """Return the provided dataset whose rows are stored most out of order."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return Dataset(
        spark, data_dir / "odd" if (data_dir / "odd").exists() else data_dir / "sf0.01"
    )
