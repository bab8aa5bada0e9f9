"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from articleflow.cli import runner
from articleflow.queries import inputs
from articleflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the small sample tables, preferring the variant with extra nulls and duplicates."""
    return (
        _sample_data_path("odd")
        if Path(_sample_data_path("odd")).is_dir()
        else _sample_data_path("sf0.01")
    )


@pytest.fixture(scope="session")
def enricher(spark, tiny_dir):
    return inputs.get_enricher(spark, tiny_dir)


@pytest.fixture
def folder(tmp_path, tiny_dir):
    """Return a data folder with only the saved encoder and classifier, so a test can add its own tables."""
    for name in ("token_vectors.parquet", "classifier_units.parquet"):
        (tmp_path / name).symlink_to(Path(tiny_dir, name).resolve())
    return tmp_path


@pytest.fixture
def command_line(spark, monkeypatch, capsys):
    """Provide a helper that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(runner, "build_session", lambda name: spark)

    def run(main, command: str, **options) -> str:
        flags = {
            f"--{name.replace('_', '-')}": value for name, value in options.items()
        }
        main(
            [
                command,
                *(
                    flag if value is True else f"{flag}={value}"
                    for flag, value in flags.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run
