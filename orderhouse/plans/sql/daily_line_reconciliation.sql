SELECT *, (cleaned_lines = fact_lines + rejected_lines AND cleaned_revenue = fact_revenue + rejected_revenue) AS balanced
FROM (
    SELECT order_date,
           count(*) AS cleaned_lines,
           count(*) FILTER (WHERE in_fact) AS fact_lines,
           count(*) FILTER (WHERE NOT in_fact) AS rejected_lines,
           CAST(coalesce(sum(total_price), 0) AS DECIMAL(20, 2)) AS cleaned_revenue,
           CAST(coalesce(sum(total_price) FILTER (WHERE in_fact), 0) AS DECIMAL(20, 2)) AS fact_revenue,
           CAST(coalesce(sum(total_price) FILTER (WHERE NOT in_fact), 0) AS DECIMAL(20, 2)) AS rejected_revenue
    FROM (SELECT order_date, total_price,
                 (order_date IS NOT NULL AND time_id IS NOT NULL AND sku IS NOT NULL) AS in_fact
          FROM timed)
    GROUP BY order_date
)
