-- uses: billing_lines
WITH lines AS (
    SELECT *, count(*) AS copies FROM billing_lines GROUP BY ALL
), judged AS (
    SELECT copies, daily_revenue_usd,
           (facility_id IS NULL)::INT + (customer_id IS NULL)::INT
               + (daily_revenue_usd IS NULL)::INT AS no_null_critical_columns,
           coalesce(daily_revenue_usd NOT BETWEEN 0 AND 100000, false)::INT
               AS value_range_daily_revenue_usd,
           (copies > 1)::INT AS no_duplicate_records,
           (facility_region IS NULL)::INT AS valid_facility_ids,
           coalesce(invoice_status NOT IN ('paid', 'pending', 'overdue'), true)::INT
               AS valid_invoice_status
    FROM lines LEFT JOIN facilities USING (facility_id)
    UNION ALL
    SELECT 0, NULL, 0, 0, 0, 0, 0
)
SELECT check_name, sum(failures * copies)::BIGINT AS records_failed, records_failed = 0 AS passed,
       coalesce(sum(daily_revenue_usd * copies) FILTER (failures > 0), 0) AS revenue_affected_usd
FROM judged UNPIVOT (failures FOR check_name IN (
    no_null_critical_columns, value_range_daily_revenue_usd, no_duplicate_records,
    valid_facility_ids, valid_invoice_status))
GROUP BY check_name
