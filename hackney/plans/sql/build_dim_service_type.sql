SELECT * FROM dim_service_type
