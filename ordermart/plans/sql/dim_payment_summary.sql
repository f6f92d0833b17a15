SELECT * FROM dim_payment_summary
