-- needs: roster, hh_activity
SELECT household, n_devices FROM roster WHERE household NOT IN (SELECT household FROM hh_activity)
