-- uses: demand_response_records
SELECT response_id, r.eia_region,
       CASE WHEN count(verdict) > 0 THEN 'ok'
            WHEN any_value(json_type(valid_json(body))) = 'OBJECT' THEN 'no_data'
            ELSE 'unreadable' END AS status,
       count(verdict) AS records,
       count(*) FILTER (verdict = 'other_series') AS other_series,
       count(*) FILTER (verdict = 'bad_period') AS bad_period,
       count(*) FILTER (verdict = 'outside_window') AS outside_window,
       count(*) FILTER (verdict = 'kept') AS kept
FROM energy_responses r LEFT JOIN demand_response_records USING (response_id)
GROUP BY response_id, r.eia_region
