SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_id,
       order_date,
       CAST(day(order_date) AS INTEGER) AS day,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(weekofyear(order_date) AS INTEGER) AS week_of_year,
       CAST(isodow(order_date) AS INTEGER) AS weekday_num,
       dayname(order_date) AS weekday_name
FROM (SELECT DISTINCT order_date FROM silver_clean WHERE order_date IS NOT NULL)
