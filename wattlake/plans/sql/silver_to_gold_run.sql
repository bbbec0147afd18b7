-- uses: facility_energy_kpis, regional_performance, capacity_summary, ml_features
SELECT 'facility_energy_kpis' AS table_name, count(*) AS row_count, 19 AS column_count,
       count(DISTINCT facility_id) AS entity_count, min(measurement_date) AS first_date,
       max(measurement_date) AS last_date, sum(total_energy_mwh) AS total_energy_mwh
FROM facility_energy_kpis
UNION ALL
SELECT 'regional_performance', count(*), 13, count(DISTINCT facility_region),
       min(measurement_date), max(measurement_date), sum(total_regional_energy_mwh)
FROM regional_performance
UNION ALL
SELECT 'capacity_summary', count(*), 20, count(DISTINCT facility_id),
       min(report_date), max(report_date), NULL
FROM capacity_summary
UNION ALL
SELECT 'ml_features', count(*), 23, count(DISTINCT facility_id),
       min(date), max(date), sum(total_energy_mwh)
FROM ml_features
