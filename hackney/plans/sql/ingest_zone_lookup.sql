SELECT location_id AS locationid, borough, zone, service_zone FROM zones
