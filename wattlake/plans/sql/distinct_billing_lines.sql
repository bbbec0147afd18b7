-- uses: billing_lines
SELECT DISTINCT *, fold(customer_name) AS customer, date_trunc('month', billing_date)::DATE AS month
FROM billing_lines
