SELECT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date,
       order_delivered_customer_date,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days
FROM current_orders
WHERE date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                CAST(order_delivered_customer_date AS DATE)) > 0
