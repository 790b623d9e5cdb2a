SELECT * FROM ops_mart
