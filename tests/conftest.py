"""Shared fixtures: one local Spark session for the whole run, the test-data
folders, and a DuckDB connection with the tables registered as views."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from growthlens.session import build_session

TABLES = ("post_log", "browse_log", "reaction_log", "social_log", "blog_lengths",
          "growth_targets", "scoring_ids", "attribute_lines", "blog_texts")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="growthlens-test-")
    session = build_session(
        "growthlens-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.ui.enabled": "false",
              "spark.ui.showConsoleProgress": "false",
              "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
