SELECT f.order_date, r.ingredient, CAST(sum(f.quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM fact f
JOIN (
    SELECT DISTINCT product_sk, lower(trim(item)) AS ingredient
    FROM (SELECT product_sk, unnest(string_split(ingredients, ',')) AS item FROM dim_product)
    WHERE lower(trim(item)) <> ''
) r ON r.product_sk = f.product_sk
GROUP BY f.order_date, r.ingredient
