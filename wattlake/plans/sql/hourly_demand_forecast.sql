-- uses: energy_silver
WITH timelines AS (
    SELECT facility_id, source_region, measurement_hour, count(*) AS observations,
           list([energy_demand_mwh, 0] ORDER BY measurement_timestamp) AS steps
    FROM energy_silver WHERE source_region IS NOT NULL GROUP BY ALL
), smoothed AS (
    SELECT *, list_reduce(steps, lambda state, step: [
               state[1] + alpha * (step[1] - state[1]),
               state[2] + (step[1] - state[1]) ^ 2]) AS state
    FROM (SELECT *, unnest(range(1, 10)) / 10 AS alpha FROM timelines)
), scored AS (
    SELECT *, sum(state[2]) OVER trial AS squares, sum(observations - 1) OVER trial AS errors
    FROM smoothed WINDOW trial AS (PARTITION BY facility_id, source_region, alpha)
), best AS (
    SELECT * FROM scored
    QUALIFY squares <= min(squares) OVER (PARTITION BY facility_id, source_region) * (1 + 1e-9)
)
SELECT facility_id, source_region, measurement_hour, observations, alpha, state[1] AS forecast_mwh,
       sqrt(squares / nullif(errors, 0)) AS series_rmse_mwh
FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY facility_id, source_region)
