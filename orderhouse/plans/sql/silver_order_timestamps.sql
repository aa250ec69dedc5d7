SELECT line_id, order_date, order_time FROM silver_clean
