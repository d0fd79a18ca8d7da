WITH timed AS (
    SELECT o.order_id, c.customer_state, order_delivered_carrier_date AS handed_over,
           CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late,
           epoch(order_approved_at - order_purchase_timestamp) AS approval,
           epoch(order_delivered_carrier_date - order_approved_at) AS handover,
           epoch(order_delivered_customer_date - order_delivered_carrier_date) AS transport
    FROM current_orders o JOIN shop_customers c USING (customer_id)
    WHERE order_approved_at >= order_purchase_timestamp AND order_delivered_carrier_date >= order_approved_at
      AND order_delivered_customer_date >= order_delivered_carrier_date
),
limits AS (SELECT order_id, max(shipping_limit_date) AS last_limit FROM order_lines GROUP BY order_id),
states AS (SELECT DISTINCT order_id, seller_state FROM order_lines JOIN sellers USING (seller_id)),
means AS (
    SELECT seller_state, customer_state, count(*) AS n_orders, count(*) FILTER (late) AS n_late,
           count(*) FILTER (late AND handed_over > last_limit) AS n_late_handover,
           (SUM(approval) FILTER (late) / count(*) FILTER (late) - SUM(approval) FILTER (NOT late) / count(*) FILTER (NOT late)) / 86400 AS a,
           (SUM(handover) FILTER (late) / count(*) FILTER (late) - SUM(handover) FILTER (NOT late) / count(*) FILTER (NOT late)) / 86400 AS h,
           (SUM(transport) FILTER (late) / count(*) FILTER (late) - SUM(transport) FILTER (NOT late) / count(*) FILTER (NOT late)) / 86400 AS t
    FROM timed JOIN states USING (order_id) JOIN limits USING (order_id)
    GROUP BY seller_state, customer_state
)
SELECT seller_state, customer_state, n_orders, n_late, n_late_handover,
       a AS extra_approval_days, h AS extra_handover_days, t AS extra_transport_days,
       CASE WHEN a >= h AND a >= t THEN 'approval' WHEN h >= t THEN 'handover' WHEN t IS NOT NULL THEN 'transport' END AS main_cause
FROM means
