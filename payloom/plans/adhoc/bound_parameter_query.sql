FROM worker WHERE salary > 300000 AND last_name <> 'x'' OR ''1''=''1'
