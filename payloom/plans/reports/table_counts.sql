SELECT (SELECT count(*) FROM worker) AS worker_rows,
       (SELECT count(*) FROM bonus) AS bonus_rows,
       (SELECT count(*) FROM title) AS title_rows
