-- Sales per store and calendar day.
SELECT store_id, CAST(invoice_date AS DATE) AS sale_date,
       CAST(count(*) AS BIGINT) AS sale_count,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(total_tax), 0) AS DECIMAL(28,2)) AS tax
FROM invoices WHERE invoice_type = 'Sale'
GROUP BY store_id, CAST(invoice_date AS DATE)
