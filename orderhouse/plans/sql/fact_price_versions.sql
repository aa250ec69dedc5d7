, daily_prices AS (
    SELECT sku, order_date, unit_price AS list_price
    FROM (SELECT sku, order_date, unit_price, row_number() OVER (PARTITION BY sku, order_date ORDER BY count(*) DESC, unit_price) AS place
          FROM silver_clean
          WHERE sku IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL
          GROUP BY sku, order_date, unit_price)
    WHERE place = 1
),
versions AS (
    SELECT sku, order_date AS valid_from, list_price, row_number() OVER (PARTITION BY sku ORDER BY order_date) AS version
    FROM (SELECT *, lag(list_price) OVER (PARTITION BY sku ORDER BY order_date) AS before FROM daily_prices)
    WHERE list_price IS DISTINCT FROM before
),
placed AS (
    SELECT t.*, (SELECT greatest(1, count(*)) FROM versions v WHERE v.sku = t.sku AND v.valid_from <= t.order_date) AS version
    FROM timed t
    WHERE t.order_date IS NOT NULL AND t.time_id IS NOT NULL AND t.sku IS NOT NULL
)
SELECT p.order_id, p.line_id, p.sku, p.order_date, CAST(v.version AS INTEGER) AS version, v.valid_from, v.list_price,
       p.quantity, p.unit_price, p.total_price
FROM placed p
LEFT JOIN versions v ON v.sku = p.sku AND v.version = p.version
