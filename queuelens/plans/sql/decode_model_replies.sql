SELECT * FROM decoded
