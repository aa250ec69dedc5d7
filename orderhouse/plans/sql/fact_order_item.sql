SELECT order_id, line_id, order_date, date_id, time_id, CAST(product_sk AS BIGINT) AS product_sk,
       quantity, unit_price, total_price
FROM fact
