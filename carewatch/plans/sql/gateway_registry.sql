-- needs: gateways
SELECT line_id, gateway_id, block, location, zone FROM gateways
