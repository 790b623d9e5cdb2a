SELECT * FROM review_mart
