SELECT 'Worker' AS table_name,
       'WORKER_ID,FIRST_NAME,LAST_NAME,SALARY,JOINING_DATE,DEPARTMENT' AS column_names,
       count(*) AS row_count,
       coalesce(sum(length(concat(first_name, last_name, joining_date, department))), 0)::BIGINT AS text_chars
FROM worker
UNION ALL
SELECT 'Bonus', 'WORKER_REF_ID,BONUS_AMOUNT,BONUS_DATE', count(*),
       coalesce(sum(length(bonus_date)), 0)::BIGINT
FROM bonus
UNION ALL
SELECT 'Title', 'WORKER_REF_ID,WORKER_TITLE,AFFECTED_FROM', count(*),
       coalesce(sum(length(concat(worker_title, affected_from))), 0)::BIGINT
FROM title
UNION ALL
SELECT 'HighPay', 'WORKER_ID,SALARY', count(*), 0 FROM worker WHERE salary > 100000
