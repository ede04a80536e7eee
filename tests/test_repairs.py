"""Recovered lines, erased clients, values at given places, and conversions lost to incidents."""

from __future__ import annotations

import random

import pytest

from adpulse.operators.places import values_at
from adpulse.plans import analytics, duckdb_sql
from tests.conftest import data_dir
from tests.feeds import RUN1_CAMPAIGNS, RUN1_CLIENTS, campaigns, clients, d, daily, run1_tables, write_feeds
from tests.parity import duck_rows


def test_values_at_places_of_a_descending_order(spark):
    draw = random.Random(4)
    values = [draw.choice([0, 0, 0, draw.randint(-50, 50)]) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v int").repartition(6)
    places = [1, 2, 100, 250, 251, 499, 500, 501]
    assert values_at(rows, "v", places) == {n: sorted(values, reverse=True)[n - 1] for n in places if n <= 500}
    assert values_at(rows.limit(0), "v", [1]) == {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conversion_loss_matches_duckdb(spark, scale):
    def rounded(rows):
        return sorted((*row[:4], round(row[4], 6)) for row in rows)

    got = analytics.incident_conversion_loss(spark, data_dir(scale)).collect()
    assert rounded(got) == rounded(duck_rows(data_dir(scale), duckdb_sql.INCIDENT_CONVERSION_LOSS_SQL))
