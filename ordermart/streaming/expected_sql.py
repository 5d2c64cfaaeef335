"""Expected-result SQL (DuckDB dialect) for the final results of the streaming jobs.

Once a stream has read a whole table, its result must equal these batch
queries over the same table.
"""

from __future__ import annotations

from ordermart.plans.expected_sql import SALES_BY_CATEGORY_SQL

STREAM_SALES_BY_CATEGORY_SQL = SALES_BY_CATEGORY_SQL

STREAM_DEDUP_DOCUMENTS_SQL = """
SELECT id AS order_id, min(batch_date) AS first_batch_date, min(received_at) AS first_received_at,
       CAST(count(*) AS BIGINT) AS n_rows
FROM order_docs GROUP BY id"""

STREAM_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(received_at AS DATE) AS arrival_day, CAST(count(*) AS BIGINT) AS n_documents,
       CAST(count(DISTINCT id) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE batch_date - CAST(received_at AS DATE) >= 2) AS BIGINT) AS n_late
FROM order_docs GROUP BY 1"""
