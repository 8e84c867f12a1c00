-- needs: hh_activity
SELECT tick, household, sensor_type, n_messages FROM hh_activity
