SELECT *, CAST(year(pickup_at) * 100 + month(pickup_at) AS INTEGER) AS pickup_month FROM fact
