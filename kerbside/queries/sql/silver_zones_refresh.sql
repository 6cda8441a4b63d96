SELECT * FROM newest_zones
