-- Employees hired at least five calendar-year boundaries before 2026-12-31.
SELECT CAST(count(employee_id) AS BIGINT) AS employees
FROM hr_employees WHERE 2026 - year(hire_date) >= 5
