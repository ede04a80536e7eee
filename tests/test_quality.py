"""Key, reference, required-value and fit checks on small rows built here."""

from __future__ import annotations

import pytest
from adpulse.operators.maintenance import Warehouse


def test_conform_fills_only_omitted_columns(spark):
    wh = Warehouse.create(spark, "test-conform")
    df = spark.createDataFrame([("C1", None)], "id string, name string")
    row = wh.conform("clients", df, now="2026-01-01 00:00:00").first()
    assert row["name"] is None and row["is_active"] is True
    assert str(row["updated_at"]) == "2026-01-01 00:00:00"
