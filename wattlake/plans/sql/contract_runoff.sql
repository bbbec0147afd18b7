-- uses: distinct_billing_lines
WITH contracts AS (
    SELECT * EXCLUDE (month) FROM distinct_billing_lines SEMI JOIN facilities USING (facility_id)
    QUALIFY billing_date = max(billing_date) OVER (PARTITION BY facility_id)
), months AS (
    SELECT *, (DATE '2025-04-01' + to_months(ahead::INT))::DATE AS month,
           month BETWEEN coalesce(contract_start_date, month) AND coalesce(contract_end_date, month)
               AS in_force
    FROM (SELECT *, unnest(range(36)) AS ahead FROM contracts)
)
SELECT facility_id, month, count(*) FILTER (in_force) AS contracts,
       coalesce(sum(rack_count) FILTER (in_force), 0)::BIGINT AS racks,
       coalesce(sum(power_allocation_kw) FILTER (in_force), 0) AS power_kw,
       coalesce(sum(months.monthly_rate_usd) FILTER (in_force), 0) AS monthly_rate_usd,
       coalesce(sum(months.monthly_rate_usd)
                FILTER (in_force AND contract_end_date <= last_day(month)), 0) AS expiring_rate_usd
FROM months GROUP BY facility_id, month
