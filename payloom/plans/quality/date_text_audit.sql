WITH dates(table_name, stamp) AS (
    SELECT 'worker', joining_date FROM worker
    UNION ALL SELECT 'bonus', bonus_date FROM bonus
    UNION ALL SELECT 'title', affected_from FROM title
)
SELECT table_name,
       CASE WHEN strftime(try_cast(stamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = stamp
             AND length(stamp) = 19 AND stamp >= '0001' THEN 'valid'
            WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'impossible'
            WHEN stamp = '' THEN 'empty'
            ELSE 'other' END AS form,
       count(*) AS row_count, min(stamp) AS lowest_text, max(stamp) AS highest_text
FROM dates
GROUP BY ALL
