SELECT * FROM dim_payment_type
