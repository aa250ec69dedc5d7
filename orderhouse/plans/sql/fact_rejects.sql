SELECT order_id, line_id, order_time, sku, total_price,
       CASE WHEN order_date IS NULL THEN 'bad_date'
            WHEN time_id IS NULL THEN 'bad_time'
            ELSE 'no_product' END AS reason
FROM timed
WHERE order_date IS NULL OR time_id IS NULL OR sku IS NULL
