-- needs: devices
roster AS (
    SELECT household, count(*) AS n_devices, list_sort(list_distinct(list(sensor_type))) AS sensor_types
    FROM devices
    GROUP BY household
)
