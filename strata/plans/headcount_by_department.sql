-- Employees per department.
SELECT department, CAST(count(employee_id) AS BIGINT) AS employees
FROM hr_employees GROUP BY department
