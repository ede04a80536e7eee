"""Build small feed tables for tests.

All names, sites and managers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

CLIENT_SCHEMA = ("snapshot_date date, received_at timestamp_ntz, id string, name string, "
                 "website string, industry string, manager string")
CAMPAIGN_SCHEMA = ("snapshot_date date, received_at timestamp_ntz, id string, client_id string, "
                   "platform string, type string, start_date string")
AD_SCHEMA = ("file_date date, received_at timestamp_ntz, date string, campaign_id string, "
             "impressions string, clicks string, cost string, conversions string")
SITE_SCHEMA = ("file_date date, received_at timestamp_ntz, date string, client_id string, "
               "load_time_ms string, uptime_pct string, server_errors string")
RAW_CLIENTS_SCHEMA = "id bigint, name string, registration_date date"
RAW_ORDERS_SCHEMA = "id bigint, client_id bigint, amount decimal(10,2), order_date date"

SCHEMAS = {"client_feed": CLIENT_SCHEMA, "campaign_feed": CAMPAIGN_SCHEMA,
           "ad_stat_feed": AD_SCHEMA, "site_check_feed": SITE_SCHEMA,
           "raw_clients": RAW_CLIENTS_SCHEMA, "raw_orders": RAW_ORDERS_SCHEMA}


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_feeds(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table (missing ones empty) as ``<dir>/<name>.parquet``; returns the folder."""
    root = tempfile.mkdtemp(prefix="adpulse-feeds-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def clients(snapshot: str, received: str, rows: list[tuple]) -> list[tuple]:
    return [(d(snapshot), ts(received), *r) for r in rows]


def campaigns(snapshot: str, received: str, rows: list[tuple]) -> list[tuple]:
    return [(d(snapshot), ts(received), *r) for r in rows]


def daily(file_date: str, received: str, rows: list[tuple]) -> list[tuple]:
    return [(d(file_date), ts(received), *r) for r in rows]


RUN1_CLIENTS = [("C1", "Alpha", "a.example", "Auto", "Ann"),
                ("C2", "Beta", "a.example", "EdTech", "Ann"),
                ("C3", "Gamma", "c.example", "Auto", "Bo"),
                ("C4", "Delta", "d.example", "Auto", "Bo")]
RUN1_CAMPAIGNS = [("K1", "C1", "Web", "search", "2025-01-01"),
                  ("K2", "C2", "Web", "search", "2025-01-01"),
                  ("K3", "C3", "App", "search", "2025-01-01"),
                  ("K4", "C1", "Web", "search", "2025-01-01")]
RUN1_ADS = [("2026-01-08", "K1", "100", "2", "2.01", "2"),
            ("2026-01-08", "K2", "1000", "10", "30.00", "0"),
            ("2026-01-08", "K3", "0", "0", "0.05", "0"),
            ("2026-01-08", "K9", "10", "1", "1.00", "1"),
            ("2026-1-8", "K4", "10", "1", "1.00", "1")]
RUN1_SITES = [("2026-01-08", "C1", "200", "100.0", "0"),
              ("2026-01-08", "C2", "201", "90.0", "0"),
              ("2026-01-08", "C3", "3000", "95.5", "7")]


def run1_tables(client_rows=None, campaign_rows=None, ad_rows=None, site_rows=None) -> dict:
    """The first run of the worked example, dated 2026-01-08, with optional replacements."""
    return {
        "client_feed": clients("2026-01-08", "2026-01-08 06:00:00", client_rows or RUN1_CLIENTS),
        "campaign_feed": campaigns("2026-01-08", "2026-01-08 06:10:00",
                                   campaign_rows or RUN1_CAMPAIGNS),
        "ad_stat_feed": daily("2026-01-08", "2026-01-09 05:00:00", ad_rows or RUN1_ADS),
        "site_check_feed": daily("2026-01-08", "2026-01-09 05:30:00", site_rows or RUN1_SITES),
    }
