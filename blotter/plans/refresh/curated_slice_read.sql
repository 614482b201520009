SELECT new_date, id, case_number, primary_type, block, description
FROM typed_incidents
WHERE new_date BETWEEN '2019-03-15' AND '2022-03-14' AND primary_type IN ('BURGLARY', 'ROBBERY')
