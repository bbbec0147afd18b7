-- uses: distinct_billing_lines
WITH lines AS (
    SELECT month, facility_region, contract_type, customer,
           coalesce(fold(invoice_status), '') AS status, coalesce(daily_revenue_usd, 0) AS usd,
           round_even(sum(usd) OVER (PARTITION BY month, facility_region, contract_type, customer)
                      * 100, 0) AS customer_cents
    FROM distinct_billing_lines LEFT JOIN facilities USING (facility_id)
)
SELECT month, facility_region, contract_type, count(*) AS lines, sum(usd) AS revenue_usd,
       sum(if(status = 'paid', usd, 0)) AS paid_usd,
       sum(if(status = 'pending', usd, 0)) AS pending_usd,
       sum(if(status = 'overdue', usd, 0)) AS overdue_usd,
       sum(if(status IN ('paid', 'pending', 'overdue'), 0, usd)) AS other_usd,
       count(DISTINCT customer) AS customers,
       first(customer ORDER BY customer_cents DESC, customer) FILTER (customer IS NOT NULL)
           AS top_customer
FROM lines GROUP BY month, facility_region, contract_type
