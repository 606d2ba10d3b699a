SELECT * FROM dim_vendor
