SELECT sku, count(*) AS records_estimate
FROM ingested
WHERE sku IS NOT NULL
GROUP BY sku
HAVING count(*) >= 0.02 * (SELECT count(*) FROM ingested WHERE sku IS NOT NULL)
