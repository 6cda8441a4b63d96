SELECT location_id, if(borough IN ('', 'N/A'), 'Unknown', borough) AS borough, zone_name,
    if(service_zone IN ('', 'N/A'), 'Unknown', service_zone) AS service_zone
FROM newest_zones
