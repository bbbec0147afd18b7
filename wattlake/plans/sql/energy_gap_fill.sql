-- uses: hourly_series
SELECT facility_id, source_region, hour_start + to_hours(ahead) AS hour_start,
       CASE WHEN ahead = 0 THEN mwh
            WHEN step <= 7 THEN mwh + (next_mwh - mwh) * ahead / step END AS demand_mwh,
       CASE WHEN ahead = 0 THEN 'observed' WHEN step <= 7 THEN 'interpolated'
            ELSE 'missing' END AS fill_state
FROM (SELECT *, unnest(range(step)) AS ahead FROM hourly_series)
