SELECT * FROM (VALUES
    ('dim_date', 1, 'date_id', 'int', false),
    ('dim_date', 2, 'order_date', 'timestamp', true),
    ('dim_date', 3, 'day', 'int', true),
    ('dim_date', 4, 'month', 'int', true),
    ('dim_date', 5, 'year', 'int', true),
    ('dim_date', 6, 'quarter', 'int', true),
    ('dim_date', 7, 'week_of_year', 'int', true),
    ('dim_date', 8, 'weekday_num', 'int', true),
    ('dim_date', 9, 'weekday_name', 'string', true),
    ('dim_time', 1, 'time_id', 'int', false),
    ('dim_time', 2, 'order_time', 'string', true),
    ('dim_time', 3, 'hour', 'int', true),
    ('dim_time', 4, 'minute', 'int', true),
    ('dim_time', 5, 'timeslot', 'string', true),
    ('dim_product', 1, 'sku', 'string', false),
    ('dim_product', 2, 'base_sku', 'string', true),
    ('dim_product', 3, 'size', 'string', true),
    ('dim_product', 4, 'unit_price', 'decimal(8,2)', true),
    ('dim_product', 5, 'ingredients', 'string', true),
    ('dim_product', 6, 'product_name', 'string', true),
    ('dim_product', 7, 'category', 'string', true),
    ('dim_product', 8, 'product_sk', 'bigint', false),
    ('fact_order_item', 1, 'order_date', 'timestamp', true),
    ('fact_order_item', 2, 'date_id', 'int', true),
    ('fact_order_item', 3, 'time_id', 'int', true),
    ('fact_order_item', 4, 'product_sk', 'bigint', true),
    ('fact_order_item', 5, 'quantity', 'int', true),
    ('fact_order_item', 6, 'unit_price', 'decimal(8,2)', true),
    ('fact_order_item', 7, 'total_price', 'decimal(10,2)', true),
    ('fact_order_item', 8, 'order_id', 'bigint', false),
    ('fact_order_item', 9, 'line_id', 'bigint', false)
) AS t(table_name, position, column_name, data_type, nullable)
