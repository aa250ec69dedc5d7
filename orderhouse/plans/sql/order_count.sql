SELECT count(DISTINCT order_id) AS orders, count(*) AS lines FROM star
