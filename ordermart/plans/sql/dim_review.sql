SELECT * FROM dim_review
