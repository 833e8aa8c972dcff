SELECT * REPLACE (
           if(worker.salary < 50000, worker.salary + 2500, worker.salary) AS salary,
           if(worker.salary < 30000, 'Pay Review', department) AS department
       ),
       worker.salary < 50000 AS updated
FROM worker
