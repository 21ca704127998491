-- Salary total and headcount per department: early hires, all hires, all without Legal.
SELECT CAST(state AS INTEGER) AS state, department, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary,
       CAST(count(*) AS BIGINT) AS employees
FROM hr_employees CROSS JOIN (VALUES (0), (1), (2)) AS s(state)
WHERE department IS NOT NULL
  AND (state > 0 OR hire_date < DATE '2026-01-01') AND (state < 2 OR department <> 'Legal')
GROUP BY ALL
