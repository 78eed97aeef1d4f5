{common}
SELECT row_id, name FROM named
