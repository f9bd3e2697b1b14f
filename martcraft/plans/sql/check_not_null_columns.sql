SELECT * FROM chk_not_null WHERE null_rows > 0
