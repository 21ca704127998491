-- Names split on a space and addresses on commas.
SELECT employee_id,
       split_part(first_name || ' ' || last_name, ' ', 1) AS first_name,
       split_part(first_name || ' ' || last_name, ' ', 2) AS last_name,
       salary, hire_date,
       split_part(address, ',', 1) AS street,
       split_part(address, ',', 2) AS city,
       split_part(address, ',', 3) AS country,
       split_part(address, ',', 4) AS zip
FROM hr_employees
