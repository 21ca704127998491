-- Salary total and headcount per department once the Legal rows are removed.
SELECT department, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary, CAST(count(*) AS BIGINT) AS employees
FROM hr_employees WHERE department IS DISTINCT FROM 'Legal' GROUP BY department
