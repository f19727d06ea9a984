-- Sale count and pre-tax revenue on the day of 2024-12-31 12:00.
SELECT CAST(count(*) AS BIGINT) AS sale_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM invoices
WHERE invoice_type = 'Sale' AND invoice_date >= TIMESTAMP '2024-12-31 00:00:00'
  AND invoice_date < TIMESTAMP '2025-01-01 00:00:00'
