FROM worker WHERE salary > 100000
