-- uses: facility_energy_kpis
SELECT * EXCLUDE (_gold_layer, _gold_table, _gold_build_timestamp) FROM facility_energy_kpis
