SELECT * FROM (
    SELECT *,
        CASE WHEN line_id = 'line_id' AND order_id = 'order_id' AND sku = 'sku' AND quantity = 'quantity'
                  AND order_date = 'order_date' AND order_time = 'order_time' AND unit_price = 'unit_price'
                  AND total_price = 'total_price' AND size = 'size' AND category = 'category'
                  AND ingredients = 'ingredients' AND product_name = 'product_name' THEN 'header'
             WHEN TRY_CAST(trunc(TRY_CAST(trim(order_id) AS DECIMAL(38, 18))) AS BIGINT) IS NULL THEN 'no_order_id'
             WHEN TRY_CAST(trunc(TRY_CAST(trim(line_id) AS DECIMAL(38, 18))) AS BIGINT) IS NULL THEN 'no_line_id'
        END AS reason
    FROM backfill_rows
)
WHERE reason IS NOT NULL
