-- Employees whose descending annual-salary percent rank is at most 0.10 (NULL highest).
SELECT employee_id, annual_salary FROM (
  SELECT employee_id, CAST(salary * 12 AS DECIMAL(10,2)) AS annual_salary,
         percent_rank() OVER (ORDER BY salary * 12 DESC NULLS FIRST) AS pr
  FROM hr_employees) WHERE pr <= 0.10
