-- needs: roster
SELECT household, n_devices, sensor_types,
       MAP(sensor_types, list_transform(sensor_types, lambda x: CAST(0 AS BIGINT))) AS counters
FROM roster
