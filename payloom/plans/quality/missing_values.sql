WITH layouts(table_name, names) AS (
    VALUES ('worker_raw', ['worker_id', 'first_name', 'last_name', 'salary', 'joining_date', 'department']),
           ('bonus_raw', ['worker_ref_id', 'bonus_amount', 'bonus_date']),
           ('title_raw', ['worker_ref_id', 'worker_title', 'affected_from'])
), delivered(table_name, fields) AS (
    SELECT 'worker_raw', [worker_id, first_name, last_name, salary, joining_date, department] FROM worker_raw
    UNION ALL SELECT 'bonus_raw', [worker_ref_id, bonus_amount, bonus_date] FROM bonus_raw
    UNION ALL SELECT 'title_raw', [worker_ref_id, worker_title, affected_from] FROM title_raw
), cells AS (
    SELECT table_name, fields IS NOT NULL AS is_record, unnest(names) AS column_name, unnest(fields) AS cell
    FROM layouts LEFT JOIN (FROM delivered WHERE fields[1] <> '') USING (table_name)
)
SELECT table_name, column_name,
       count(*) FILTER (is_record) AS records,
       count(*) FILTER (is_record AND cell IS NULL) AS null_values,
       count(*) FILTER (trim(cell, ' "') = '') AS empty_values,
       count(cell) FILTER (
           column_name IN ('worker_id', 'worker_ref_id', 'salary', 'bonus_amount')
           AND try_cast(regexp_extract(cell, '^[ "]*([+-]?[0-9]+)[ "]*$', 1) AS BIGINT) IS NULL
       ) AS bad_integers,
       null_values + bad_integers AS violations
FROM cells
GROUP BY table_name, column_name
