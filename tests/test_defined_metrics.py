"""Tests for metrics defined in a config file."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from showtally.jobs.defined_metrics import (
    InvalidDefinitionError,
    MetricDefinition,
    read_definitions,
    store_defined_metrics,
)
from showtally.jobs.warehouse import Warehouse
from tests.comparison import assert_rows_equal
from tests.tables import at
from tests.worked_example import TABLES

CLOSES_METRIC = MetricDefinition("closes", "live_histories", "close_time", "rows")
PAYMENTS_METRIC = MetricDefinition(
    "day", "payment_history", "complete_time", "sum", "money", "uuid = 'a'"
)


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).defined_metrics


def test_upsert_preserves_other_metrics_and_days(sources_of, table):
    store_defined_metrics(sources_of(**TABLES), [CLOSES_METRIC, PAYMENTS_METRIC], table)
    store_defined_metrics(
        sources_of(payment_history=[("a", 7, at("03-02"))]), [PAYMENTS_METRIC], table
    )
    expected = {"closes": [1, 3, 1, 0], "day": [30, 7, 0, 0]}
    assert_rows_equal(
        table.read().withColumn("day", F.day("day")),
        [
            (day, name, value)
            for name in expected
            for day, value in enumerate(expected[name], 1)
        ],
    )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"name": "closes"}, "no name twice"),
        ({"name": "Two words"}, "lower-case"),
        ({"source": "orders"}, "source must be"),
        ({"measure": "mean"}, "measure must be"),
        ({"measure": "rows"}, "a column goes with"),
        ({"column": "price"}, "no column price"),
        ({"column": "uuid"}, "not a number"),
        ({"time": "money"}, "no time column"),
        ({"where": "price > 0"}, "condition is wrong"),
        ({"where": "money >"}, "condition is wrong"),
    ],
)
def test_invalid_definition_prevents_all_writes(
    sources_of, table, tmp_path, change, message
):
    with pytest.raises(InvalidDefinitionError, match=message):
        store_defined_metrics(
            sources_of(**TABLES),
            [CLOSES_METRIC, replace(PAYMENTS_METRIC, **change)],
            table,
        )
    assert not any(tmp_path.iterdir())


def test_unknown_config_key_raises(tmp_path):
    (tmp_path / "metrics.toml").write_text(
        '[[metric]]\nname = "a"\nsorce = "income_log"'
    )
    with pytest.raises(InvalidDefinitionError, match="sorce"):
        read_definitions(tmp_path / "metrics.toml")
