-- Employees per country taken from the location.
SELECT split_part(location, '-', 2) AS country, CAST(count(employee_id) AS BIGINT) AS employees
FROM hr_employees GROUP BY 1
