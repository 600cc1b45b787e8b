"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

from __future__ import annotations

STREAM_SILVER_ORDER_DETAILS_SQL = """
SELECT OrderDetailID AS code_order_detail, OrderID AS code_order, ProductID AS code_product,
       Quantity AS mtr_quantity, updated_at AS source_updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY OrderDetailID ORDER BY updated_at DESC NULLS LAST,
      OrderID DESC NULLS LAST, ProductID DESC NULLS LAST, Quantity DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
      FROM bronze_order_details)
WHERE rn = 1"""

STREAM_HOURLY_CHANGE_COUNTS_SQL = """
SELECT date_trunc('hour', updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS rows, sum(Quantity) AS units
FROM bronze_order_details WHERE updated_at IS NOT NULL GROUP BY 1"""

STREAM_LINES_AWAIT_ORDERS_SQL = """
SELECT OrderDetailID, l.OrderID, ProductID, Quantity, l.created_at, l.updated_at, l.landed_at,
       o.version.CustomerID AS CustomerID, o.version.OrderDate AS OrderDate, o.version.ShipperID AS ShipperID,
       o.version IS NOT NULL AS has_order
FROM (SELECT DISTINCT * FROM bronze_order_details) l
LEFT JOIN LATERAL (
  SELECT b AS version FROM bronze_orders b
  WHERE b.OrderID = l.OrderID AND b.landed_at BETWEEN l.landed_at - INTERVAL 720 HOUR AND l.landed_at + INTERVAL 120 HOUR
  ORDER BY updated_at DESC NULLS LAST, CustomerID DESC NULLS LAST, OrderDate DESC NULLS LAST, ShipperID DESC NULLS LAST,
           created_at DESC NULLS LAST
  LIMIT 1) o ON true"""
