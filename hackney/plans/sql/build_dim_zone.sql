SELECT * FROM dim_zone
