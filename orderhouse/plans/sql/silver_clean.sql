SELECT * FROM silver_clean
