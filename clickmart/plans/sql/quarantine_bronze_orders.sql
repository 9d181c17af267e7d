-- Raw orders whose currency is not exactly three characters, unchanged.
SELECT *, 'bad currency' AS reason
FROM raw_orders
WHERE length(currency) <> 3
