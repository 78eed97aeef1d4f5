{common}
SELECT row_id, regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'),
                              '^([0-9]{3})([0-9]{3})([0-9]{4})$', '(\1) \2-\3') AS phone
FROM bronze
