-- Billing lines with non-finite amounts read as null. Repeats stay.
SELECT * REPLACE (finite(power_allocation_kw) AS power_allocation_kw,
                  finite(monthly_rate_usd) AS monthly_rate_usd,
                  finite(daily_revenue_usd) AS daily_revenue_usd)
FROM billing_records
