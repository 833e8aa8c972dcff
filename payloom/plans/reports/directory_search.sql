SELECT worker_id, concat(first_name, ' ', last_name) AS full_name, department, salary
FROM worker
WHERE substr(last_name, 3, 1) IN ('a', 'A') AND NOT regexp_matches(department, '^[fF][iI][eE][lL][dD]')
