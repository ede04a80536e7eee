"""The same results written as DuckDB SQL over the feed tables, for cross-checking.

Each constant is a complete statement over tables registered under their
names (``client_feed``, ``campaign_feed``, ``ad_stat_feed``,
``site_check_feed``, ``raw_clients``, ``raw_orders``). The delivery replay is
written independently of the DataFrame code: deliveries are validated with
plain aggregates and each id's stored row is its row in the latest accepted
delivery. Ratios use integer arithmetic: ``(2a + b) // (2b)`` rounds ``a / b``
half up for non-negative values, which avoids DuckDB's floating-point
division of decimals.
"""

CLIENT_SPEND_SQL = """
SELECT c.name AS client_name, CAST(sum(o.amount) AS DECIMAL(12,2)) AS total_spent
FROM raw_orders o JOIN raw_clients c ON o.client_id = c.id
GROUP BY c.name
ORDER BY total_spent DESC NULLS LAST, client_name ASC NULLS LAST
"""

CLIENT_MONTHLY_ORDERS_SQL = """
SELECT o.client_id, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       count(*) AS orders,
       CAST(sum(o.amount) AS DECIMAL(18,2)) AS total_amount,
       CAST(CAST((2 * sum(CAST(o.amount * 100 AS HUGEINT)) + count(o.amount))
                 // (2 * count(o.amount)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_amount
FROM raw_orders o
WHERE o.client_id IN (SELECT id FROM raw_clients) AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""

#: Common steps: validated deliveries, accepted snapshot rows and typed facts.
_HISTORY = r"""
WITH
cl_del AS (
  SELECT snapshot_date, received_at,
         bool_or(id IS NULL) AS null_key,
         count(id) > count(DISTINCT id) AS repeated_key,
         bool_or(coalesce(length(id) > 50, false) OR coalesce(length(name) > 255, false)
                 OR coalesce(length(website) > 255, false) OR coalesce(length(industry) > 100, false)
                 OR coalesce(length(manager) > 100, false)) AS too_long
  FROM client_feed GROUP BY 1, 2),
cl_seq AS (
  SELECT snapshot_date, received_at,
         row_number() OVER (ORDER BY snapshot_date, received_at) AS seq
  FROM cl_del WHERE NOT (null_key OR repeated_key OR too_long)),
cl_rows AS (
  SELECT f.*, s.seq FROM client_feed f JOIN cl_seq s USING (snapshot_date, received_at)),
cl_dim AS (
  SELECT id, arg_max_null(name, seq) AS name, arg_max_null(website, seq) AS website,
         arg_max_null(industry, seq) AS industry, arg_max_null(manager, seq) AS manager,
         max(seq) = (SELECT max(seq) FROM cl_seq) AS is_active,
         arg_max_null(received_at, seq) AS updated_at, min(snapshot_date) AS first_seen
  FROM cl_rows GROUP BY id),
cm_lines AS (
  SELECT f.*,
         (f.start_date IS NOT NULL AND NOT (
            regexp_full_match(f.start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND TRY_CAST(split_part(f.start_date, '-', 1) || '-' || lpad(split_part(f.start_date, '-', 2), 2, '0')
                         || '-' || lpad(split_part(f.start_date, '-', 3), 2, '0') AS DATE) IS NOT NULL)) AS bad_date,
         (f.client_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM cl_dim d WHERE d.id = f.client_id AND d.first_seen <= f.snapshot_date)) AS unknown_parent
  FROM campaign_feed f),
cm_del AS (
  SELECT snapshot_date, received_at,
         bool_or(id IS NULL) AS null_key,
         count(id) > count(DISTINCT id) AS repeated_key,
         bool_or(coalesce(length(id) > 50, false) OR coalesce(length(client_id) > 50, false)
                 OR coalesce(length(platform) > 50, false) OR coalesce(length(type) > 50, false)) AS too_long,
         bool_or(bad_date) AS bad_type, bool_or(unknown_parent) AS unknown_parent
  FROM cm_lines GROUP BY 1, 2),
cm_seq AS (
  SELECT snapshot_date, received_at,
         row_number() OVER (ORDER BY snapshot_date, received_at) AS seq
  FROM cm_del WHERE NOT (null_key OR repeated_key OR too_long OR bad_type OR unknown_parent)),
cm_rows AS (
  SELECT f.*, s.seq,
         CAST(split_part(f.start_date, '-', 1) || '-' || lpad(split_part(f.start_date, '-', 2), 2, '0')
              || '-' || lpad(split_part(f.start_date, '-', 3), 2, '0') AS DATE) AS start_day
  FROM campaign_feed f JOIN cm_seq s USING (snapshot_date, received_at)),
cm_dim AS (
  SELECT id, arg_max_null(client_id, seq) AS client_id, arg_max_null(platform, seq) AS platform,
         arg_max_null(type, seq) AS type, arg_max_null(start_day, seq) AS start_date,
         max(seq) = (SELECT max(seq) FROM cm_seq) AS is_active,
         arg_max_null(received_at, seq) AS updated_at, min(snapshot_date) AS first_seen
  FROM cm_rows GROUP BY id),
ad_load AS (
  SELECT f.* FROM ad_stat_feed f
  WHERE f.date = strftime(f.file_date, '%Y-%m-%d')
    AND EXISTS (SELECT 1 FROM cm_dim d WHERE d.id = f.campaign_id AND d.first_seen <= f.file_date)),
ad_del AS (
  SELECT file_date, received_at,
         count(campaign_id) > count(DISTINCT campaign_id) AS repeated_key,
         bool_or(NOT (regexp_full_match(coalesce(impressions, ''), '-?[0-9]+') AND TRY_CAST(impressions AS INTEGER) IS NOT NULL)
              OR NOT (regexp_full_match(coalesce(clicks, ''), '-?[0-9]+') AND TRY_CAST(clicks AS INTEGER) IS NOT NULL)
              OR NOT (regexp_full_match(coalesce(conversions, ''), '-?[0-9]+') AND TRY_CAST(conversions AS INTEGER) IS NOT NULL)
              OR NOT (regexp_full_match(coalesce(cost, ''), '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(cost AS DECIMAL(18,2)) IS NOT NULL)) AS bad_type
  FROM ad_load GROUP BY 1, 2),
ad_all_del AS (SELECT DISTINCT file_date, received_at FROM ad_stat_feed),
ad_chosen AS (
  SELECT a.file_date, max(a.received_at) AS received_at
  FROM ad_all_del a LEFT JOIN ad_del d USING (file_date, received_at)
  WHERE NOT coalesce(d.repeated_key OR d.bad_type, false)
  GROUP BY a.file_date),
ad_fact AS (
  SELECT l.file_date AS report_date, l.campaign_id,
         CAST(l.impressions AS INTEGER) AS impressions, CAST(l.clicks AS INTEGER) AS clicks,
         CAST(l.cost AS DECIMAL(18,2)) AS cost, CAST(l.conversions AS INTEGER) AS conversions
  FROM ad_load l JOIN ad_chosen c USING (file_date, received_at)),
st_load AS (
  SELECT f.* FROM site_check_feed f
  WHERE f.date = strftime(f.file_date, '%Y-%m-%d')
    AND EXISTS (SELECT 1 FROM cl_dim d WHERE d.id = f.client_id AND d.first_seen <= f.file_date)),
st_del AS (
  SELECT file_date, received_at,
         count(client_id) > count(DISTINCT client_id) AS repeated_key,
         bool_or(NOT (regexp_full_match(coalesce(load_time_ms, ''), '-?[0-9]+') AND TRY_CAST(load_time_ms AS INTEGER) IS NOT NULL)
              OR NOT (regexp_full_match(coalesce(server_errors, ''), '-?[0-9]+') AND TRY_CAST(server_errors AS INTEGER) IS NOT NULL)
              OR NOT (regexp_full_match(coalesce(uptime_pct, ''), '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(uptime_pct AS DECIMAL(5,2)) IS NOT NULL)) AS bad_type
  FROM st_load GROUP BY 1, 2),
st_all_del AS (SELECT DISTINCT file_date, received_at FROM site_check_feed),
st_chosen AS (
  SELECT a.file_date, max(a.received_at) AS received_at
  FROM st_all_del a LEFT JOIN st_del d USING (file_date, received_at)
  WHERE NOT coalesce(d.repeated_key OR d.bad_type, false)
  GROUP BY a.file_date),
st_fact AS (
  SELECT l.file_date AS check_date, l.client_id,
         CAST(l.load_time_ms AS INTEGER) AS load_time_ms, CAST(l.uptime_pct AS DECIMAL(5,2)) AS uptime_pct,
         CAST(l.server_errors AS INTEGER) AS server_errors
  FROM st_load l JOIN st_chosen c USING (file_date, received_at))
"""

CLIENT_DIMENSION_SQL = _HISTORY + """
SELECT id, name, website, industry, manager, is_active, updated_at FROM cl_dim
"""

CAMPAIGN_DIMENSION_SQL = _HISTORY + """
SELECT id, client_id, platform, type, start_date, is_active, updated_at FROM cm_dim
"""

AD_FACT_HISTORY_SQL = _HISTORY + """
SELECT report_date, campaign_id, impressions, clicks, cost, conversions FROM ad_fact
"""

SITE_FACT_HISTORY_SQL = _HISTORY + """
SELECT check_date, client_id, load_time_ms, uptime_pct, server_errors FROM st_fact
"""

PLATFORM_STATS_SQL = _HISTORY + """
, r AS (
  SELECT f.report_date, c.platform, f.clicks,
         CASE WHEN f.impressions > 0
              THEN (2 * CAST(f.clicks AS HUGEINT) * 100000000000 + f.impressions) // (2 * CAST(f.impressions AS HUGEINT)) END AS a,
         CASE WHEN f.clicks > 0
              THEN (2 * CAST(f.cost * 100 AS HUGEINT) * 100000000000 + f.clicks) // (2 * CAST(f.clicks AS HUGEINT)) END AS b
  FROM ad_fact f JOIN cm_dim c ON f.campaign_id = c.id)
SELECT report_date, platform,
       CAST(CAST((2 * sum(a) + count(a) * 10000000) // (2 * count(a) * 10000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_ctr,
       CAST(CAST((2 * sum(b) + count(b) * 100000000000) // (2 * count(b) * 100000000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_cpc,
       CAST(sum(clicks) AS INTEGER) AS clicks
FROM r GROUP BY 1, 2
"""

SITE_RELIABILITY_SQL = _HISTORY + """
SELECT f.check_date, c.website,
       CAST((2 * sum(CAST(f.load_time_ms AS HUGEINT)) + count(f.load_time_ms)) // (2 * count(f.load_time_ms)) AS INTEGER) AS avg_load_time,
       CAST(sum(f.server_errors) AS INTEGER) AS total_errors,
       CASE WHEN sum(f.server_errors) > 0 THEN 'PROBLEM' ELSE 'OK' END AS status
FROM st_fact f JOIN cl_dim c ON f.client_id = c.id
GROUP BY 1, 2
"""

CLIENT_KPI_SQL = _HISTORY + """
, g AS (
  SELECT CAST(date_trunc('month', f.report_date) AS DATE) AS report_month, c.name AS client_name,
         c.industry, sum(f.cost) AS spend, sum(f.conversions) AS conv
  FROM ad_fact f JOIN cm_dim m ON f.campaign_id = m.id JOIN cl_dim c ON m.client_id = c.id
  GROUP BY 1, 2, 3),
bad AS (
  SELECT DISTINCT report_month FROM g GROUP BY report_month, client_name HAVING count(*) > 1)
SELECT report_month, client_name, industry, CAST(spend AS DECIMAL(18,2)) AS total_spend,
       CAST(conv AS INTEGER) AS total_conversions,
       CASE WHEN conv <> 0 THEN CAST(CAST((2 * CAST(spend * 100 AS HUGEINT) + conv) // (2 * CAST(conv AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS cpl
FROM g WHERE report_month NOT IN (SELECT report_month FROM bad)
"""

AGENCY_FINANCE_SQL = _HISTORY + """
, g AS (
  SELECT CAST(date_trunc('month', f.report_date) AS DATE) AS report_month, c.manager,
         count(DISTINCT c.id) AS active_clients, sum(f.cost) AS turnover
  FROM ad_fact f JOIN cm_dim m ON f.campaign_id = m.id JOIN cl_dim c ON m.client_id = c.id
  GROUP BY 1, 2)
SELECT report_month, manager, CAST(active_clients AS INTEGER) AS active_clients,
       CAST(turnover AS DECIMAL(18,2)) AS turnover,
       CAST(CAST((2 * CAST(turnover * 100 AS HUGEINT) + 10) // 20 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS commission
FROM g
"""

FEED_DELIVERY_LAG_SQL = """
WITH d AS (
  SELECT 'ad_stat_feed' AS feed, file_date, received_at, count(*) AS lines FROM ad_stat_feed GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'site_check_feed', file_date, received_at, count(*) FROM site_check_feed GROUP BY 1, 2, 3)
SELECT feed, file_date, received_at,
       CAST(row_number() OVER (PARTITION BY feed, file_date ORDER BY received_at) AS INTEGER) AS version,
       lines, CAST(date_diff('minute', CAST(file_date AS TIMESTAMP), received_at) AS BIGINT) AS lag_minutes
FROM d
"""

DUPLICATE_FACT_KEYS_SQL = _HISTORY + """
SELECT file_date, received_at, campaign_id, count(*) AS copies
FROM ad_load GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

FACT_LINE_QUARANTINE_SQL = _HISTORY + """
SELECT f.file_date, f.received_at, f.date, f.campaign_id, f.impressions, f.clicks, f.cost, f.conversions,
       CASE WHEN f.date IS DISTINCT FROM strftime(f.file_date, '%Y-%m-%d') THEN 'other_date'
            ELSE 'unknown_campaign' END AS reason
FROM ad_stat_feed f
WHERE NOT (coalesce(f.date = strftime(f.file_date, '%Y-%m-%d'), false)
           AND EXISTS (SELECT 1 FROM cm_dim d WHERE d.id = f.campaign_id AND d.first_seen <= f.file_date))
"""

CAMPAIGN_LIFETIME_TOTALS_SQL = _HISTORY + """
SELECT campaign_id, min(report_date) AS first_date, max(report_date) AS last_date,
       CAST(count(DISTINCT report_date) AS INTEGER) AS active_days,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(cost) AS DECIMAL(18,2)) AS cost, CAST(sum(conversions) AS BIGINT) AS conversions,
       CASE WHEN sum(impressions) > 0
            THEN CAST(CAST((2 * CAST(sum(clicks) AS HUGEINT) * 10000 + sum(impressions))
                           // (2 * CAST(sum(impressions) AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS ctr_pct
FROM ad_fact GROUP BY campaign_id
"""

PLATFORM_STATS_MONTHLY_SQL = _HISTORY + """
, r AS (
  SELECT CAST(date_trunc('month', f.report_date) AS DATE) AS report_month, c.platform, f.clicks, f.cost,
         f.campaign_id,
         CASE WHEN f.impressions > 0
              THEN (2 * CAST(f.clicks AS HUGEINT) * 100000000000 + f.impressions) // (2 * CAST(f.impressions AS HUGEINT)) END AS a,
         CASE WHEN f.clicks > 0
              THEN (2 * CAST(f.cost * 100 AS HUGEINT) * 100000000000 + f.clicks) // (2 * CAST(f.clicks AS HUGEINT)) END AS b
  FROM ad_fact f JOIN cm_dim c ON f.campaign_id = c.id)
SELECT report_month, platform,
       CAST(CAST((2 * sum(a) + count(a) * 10000000) // (2 * count(a) * 10000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_ctr,
       CAST(CAST((2 * sum(b) + count(b) * 100000000000) // (2 * count(b) * 100000000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_cpc,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(cost) AS DECIMAL(18,2)) AS cost,
       count(DISTINCT campaign_id) AS campaigns
FROM r GROUP BY 1, 2
"""

ZERO_CONVERSION_SPEND_SQL = _HISTORY + """
, t AS (
  SELECT CAST(date_trunc('month', f.report_date) AS DATE) AS report_month, f.campaign_id,
         sum(f.cost) AS cost, sum(f.conversions) AS conv
  FROM ad_fact f GROUP BY 1, 2)
SELECT t.report_month, c.client_id, count(*) AS campaigns, CAST(sum(t.cost) AS DECIMAL(18,2)) AS cost
FROM t JOIN cm_dim c ON t.campaign_id = c.id
WHERE t.cost > 0 AND t.conv = 0 AND c.client_id IS NOT NULL
GROUP BY 1, 2
"""

SITE_MONTHLY_HEALTH_SQL = _HISTORY + """
, r AS (
  SELECT CAST(date_trunc('month', f.check_date) AS DATE) AS report_month, c.website, f.check_date,
         f.load_time_ms, f.uptime_pct, f.server_errors
  FROM st_fact f JOIN cl_dim c ON f.client_id = c.id),
days AS (
  SELECT report_month, website, check_date, sum(server_errors) AS e FROM r GROUP BY 1, 2, 3)
SELECT r.report_month, r.website, count(*) AS checks,
       CAST(CAST((2 * sum(CAST(r.uptime_pct * 100 AS HUGEINT)) + count(r.uptime_pct)) // (2 * count(r.uptime_pct)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS avg_uptime,
       CAST((2 * sum(CAST(r.load_time_ms AS HUGEINT)) + count(r.load_time_ms)) // (2 * count(r.load_time_ms)) AS INTEGER) AS avg_load_time,
       CAST((SELECT count(*) FROM days d WHERE d.report_month = r.report_month
             AND d.website IS NOT DISTINCT FROM r.website AND d.e > 0) AS INTEGER) AS problem_days,
       CAST(sum(r.server_errors) AS BIGINT) AS total_errors
FROM r GROUP BY 1, 2
"""

TOP_CLIENTS_BY_SPEND_SQL = _HISTORY + """
, s AS (
  SELECT CAST(date_trunc('month', f.report_date) AS DATE) AS report_month, c.id AS client_id,
         any_value(c.name) AS name, sum(f.cost) AS spend
  FROM ad_fact f JOIN cm_dim m ON f.campaign_id = m.id JOIN cl_dim c ON m.client_id = c.id
  GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY report_month ORDER BY spend DESC) AS spend_rank FROM s)
SELECT report_month, client_id, name, CAST(spend AS DECIMAL(18,2)) AS spend,
       CAST(spend_rank AS INTEGER) AS spend_rank
FROM r WHERE spend_rank <= 10
"""

CLIENT_SPEND_RUNNING_TOTAL_SQL = _HISTORY + """
, d AS (
  SELECT m.client_id, f.report_date, sum(f.cost) AS day_spend
  FROM ad_fact f JOIN cm_dim m ON f.campaign_id = m.id
  WHERE m.client_id IS NOT NULL GROUP BY 1, 2)
SELECT client_id, report_date, CAST(day_spend AS DECIMAL(18,2)) AS day_spend,
       CAST(sum(day_spend) OVER (PARTITION BY client_id, date_trunc('month', report_date)
                                 ORDER BY report_date) AS DECIMAL(18,2)) AS month_to_date
FROM d
"""

INACTIVE_MEMBER_ACTIVITY_SQL = _HISTORY + """
, k AS (
  SELECT CAST(date_trunc('month', f.report_date) AS DATE) AS report_month, f.campaign_id, f.cost,
         CASE WHEN NOT m.is_active THEN 'inactive_campaign'
              WHEN NOT c.is_active THEN 'inactive_client' END AS kind
  FROM ad_fact f JOIN cm_dim m ON f.campaign_id = m.id LEFT JOIN cl_dim c ON m.client_id = c.id)
SELECT report_month, kind, count(*) AS fact_rows, CAST(sum(cost) AS DECIMAL(18,2)) AS cost,
       count(DISTINCT campaign_id) AS campaigns
FROM k WHERE kind IS NOT NULL GROUP BY 1, 2
"""

ORPHAN_CAMPAIGNS_SQL = _HISTORY + """
SELECT snapshot_date, received_at, id, client_id FROM cm_lines WHERE unknown_parent
"""

CLIENT_RFM_SCORES_SQL = """
WITH c AS (
  SELECT o.client_id, r.name AS client_name, max(o.order_date) AS last_order, count(*) AS orders, sum(o.amount) AS total
  FROM raw_orders o JOIN raw_clients r ON r.id = o.client_id
  WHERE o.order_date IS NOT NULL AND o.amount IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_order DESC) - 1 AS later,
         rank() OVER (ORDER BY orders DESC) - 1 AS busier, rank() OVER (ORDER BY total DESC) - 1 AS larger FROM c)
SELECT client_id, client_name, CAST(date_diff('day', last_order, (SELECT max(last_order) FROM c)) AS INTEGER) AS recency_days,
       orders, CAST(total AS DECIMAL(18,2)) AS total_amount, CAST(5 - 5 * later // n AS INTEGER) AS recency_score,
       CAST(5 - 5 * busier // n AS INTEGER) AS orders_score, CAST(5 - 5 * larger // n AS INTEGER) AS amount_score
FROM b
"""

INCIDENT_CONVERSION_LOSS_SQL = _HISTORY + """
, d AS (
  SELECT m.client_id, f.campaign_id, f.clicks, f.conversions, s.server_errors > 0 AS problem
  FROM ad_fact f JOIN cm_dim m ON f.campaign_id = m.id
  JOIN st_fact s ON s.client_id = m.client_id AND s.check_date = f.report_date),
k AS (
  SELECT client_id, campaign_id, sum(clicks) FILTER (problem) AS clicks, sum(conversions) FILTER (problem) AS conversions,
         sum(clicks) FILTER (NOT problem) AS clean_clicks, sum(conversions) FILTER (NOT problem) AS clean_conversions
  FROM d GROUP BY 1, 2)
SELECT client_id, count(*) AS campaigns, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions,
       sum(CAST(clicks AS DOUBLE) * clean_conversions / clean_clicks) AS expected_conversions
FROM k WHERE clicks IS NOT NULL AND clean_clicks > 0 GROUP BY 1
"""

DROPPED_FACT_RECOVERY_SQL = _HISTORY + r"""
, left_out AS (
  SELECT f.*, trim(f.date, ' ') AS day FROM ad_stat_feed f JOIN ad_chosen c USING (file_date, received_at)
  WHERE NOT (coalesce(f.date = strftime(f.file_date, '%Y-%m-%d'), false)
             AND EXISTS (SELECT 1 FROM cm_dim d WHERE d.id = f.campaign_id AND d.first_seen <= f.file_date))),
typed AS (
  SELECT file_date, campaign_id,
         CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(
           split_part(day, '-', 1) || '-' || lpad(split_part(day, '-', 2), 2, '0')
           || '-' || lpad(split_part(day, '-', 3), 2, '0') AS DATE) END AS report_date,
         CASE WHEN regexp_full_match(impressions, '-?[0-9]+') THEN TRY_CAST(impressions AS INTEGER) END AS impressions,
         CASE WHEN regexp_full_match(clicks, '-?[0-9]+') THEN TRY_CAST(clicks AS INTEGER) END AS clicks,
         CASE WHEN regexp_full_match(cost, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(cost AS DECIMAL(18,2)) END AS cost,
         CASE WHEN regexp_full_match(conversions, '-?[0-9]+') THEN TRY_CAST(conversions AS INTEGER) END AS conversions
  FROM left_out),
ranked AS (
  SELECT t.*, rank() OVER (PARTITION BY report_date, campaign_id ORDER BY file_date DESC) AS age,
         count(*) OVER (PARTITION BY report_date, campaign_id, file_date) AS lines
  FROM typed t JOIN cm_dim d ON d.id = t.campaign_id
  WHERE report_date <= file_date AND impressions IS NOT NULL AND clicks IS NOT NULL AND cost IS NOT NULL
    AND conversions IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ad_fact f WHERE f.report_date = t.report_date AND f.campaign_id = t.campaign_id))
SELECT report_date, campaign_id, impressions, clicks, cost, conversions, file_date FROM ranked WHERE age = 1 AND lines = 1
"""
