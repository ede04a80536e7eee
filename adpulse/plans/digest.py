"""A user's own SQL on the stored warehouse, and daily files simulated from stored lists."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.parsing import parse_decimal, parse_int
from adpulse.operators.maintenance import Warehouse
from adpulse.plans import loads
from adpulse.plans.history import FeedHistory
from adpulse.session import new_work_dir
from adpulse.sources import generate
from adpulse.sources.csv_io import read_csv_dir, write_csv_by_day
from adpulse.sources.once import made_once

#: Spend of each manager's clients on a day, in the week and month up to it, and their sites with errors that day.
MANAGER_DIGEST_SQL = """
WITH figures AS (
    SELECT cl.manager, f.report_date AS day, f.cost, NULL AS broken_site
    FROM fact_advertising f JOIN campaigns c ON c.id = f.campaign_id JOIN clients cl ON cl.id = c.client_id
    WHERE f.report_date BETWEEN least(date_sub(:run_date, 6), trunc(:run_date, 'month')) AND :run_date
    UNION ALL
    SELECT cl.manager, NULL, 0, CASE WHEN s.server_errors > 0 THEN s.client_id END
    FROM fact_site_health s JOIN clients cl ON cl.id = s.client_id
    WHERE s.check_date = :run_date
)
SELECT :run_date AS report_date, manager,
       sum(CASE WHEN day = :run_date THEN cost ELSE 0 END) AS day_cost,
       sum(CASE WHEN day >= date_sub(:run_date, 6) THEN cost ELSE 0 END) AS week_cost,
       sum(CASE WHEN day >= trunc(:run_date, 'month') THEN cost ELSE 0 END) AS month_cost,
       count(DISTINCT broken_site) AS problem_sites
FROM figures GROUP BY manager
"""
#: A run date in the first days of a month, whose week began in the month before.
EXAMPLE_DIGEST_DATE = dt.date(2025, 12, 3)
#: Run dates that follow the delivered files.
COMING_DATES = [dt.date(2026, 2, 1) + dt.timedelta(days=n) for n in range(7)]


def manager_daily_digest(spark: SparkSession, source_dir: str, run_date: dt.date | str = EXAMPLE_DIGEST_DATE,
                         statement: str = MANAGER_DIGEST_SQL, warehouse: Warehouse | None = None) -> DataFrame:
    """Run a SQL report for a date on the stored warehouse and keep its rows in the digest table.

    A new warehouse is loaded from the feeds first. The date is bound as a value: text
    that is no date is refused and never becomes part of the statement.
    """
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    if warehouse is None:
        warehouse = loads.loaded_warehouse(spark, source_dir, "digest")
    warehouse.replace_partitions("manager_digest", warehouse.query(statement, run_date=day), [day])
    return warehouse.read("manager_digest").where(F.col("report_date") == F.lit(day)).select(
        "report_date", "manager", "day_cost", "week_cost", "month_cost", "problem_sites")


def simulated_daily_files(spark: SparkSession, source_dir: str, dates: list[dt.date] | None = None,
                          folder: str | None = None) -> DataFrame:
    """Write advertising and site files of coming run dates as CSV; returns the advertising lines read back.

    The active clients and campaigns are listed on the first call for ``folder`` and
    reused by later ones. The date is the only seed of a file.
    """
    folder, run = folder or new_work_dir(spark, "simulated"), new_work_dir(spark, "files").rsplit("-", 1)[1]
    h = FeedHistory(spark, source_dir)
    clients = made_once(spark, f"{folder}/clients", lambda: h.client_dimension.where("is_active").select("id"))
    campaigns = made_once(spark, f"{folder}/campaigns", lambda: h.campaign_dimension.where("is_active").select("id"))
    days = dates or COMING_DATES
    write_csv_by_day(reduce(DataFrame.unionAll, [generate.daily_site_checks(clients, day) for day in days]),
                     f"{folder}/site_files/{run}", "date")
    write_csv_by_day(reduce(DataFrame.unionAll, [generate.daily_ad_stats(campaigns, day) for day in days]),
                     f"{folder}/ad_files/{run}", "date")
    whole = ["impressions", "clicks", "conversions"]
    lines = read_csv_dir(spark, f"{folder}/ad_files/{run}", ["date", "campaign_id", *whole, "cost"])
    typed = {name: parse_int(F.col(name)) for name in whole} | {"cost": parse_decimal(F.col("cost"), 18, 2)}
    return lines.withColumns(typed | {"date": F.col("date").cast("date")}).select(
        "date", "campaign_id", "impressions", "clicks", "cost", "conversions")
