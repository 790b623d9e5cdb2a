SELECT * FROM base_mart
