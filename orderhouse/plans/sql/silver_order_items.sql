SELECT line_id, order_id, sku, quantity, order_date, order_time, unit_price, total_price FROM silver_clean
