-- Enriched HR roster at 2026-12-31.
SELECT employee_id,
       first_name || ' ' || last_name AS full_name,
       department,
       CAST(salary * 12 AS DECIMAL(10,2)) AS annual_salary,
       hire_date,
       CASE WHEN date_diff('day', hire_date, DATE '2026-12-31') < 365 THEN 'New Hire'
            WHEN date_diff('day', hire_date, DATE '2026-12-31') > 1825 THEN 'Senior'
            ELSE 'Mid-level' END AS experience_level,
       CAST(date_diff('day', hire_date, DATE '2026-12-31') AS INTEGER) AS tenure_days,
       split_part(location, '-', 1) AS state,
       split_part(location, '-', 2) AS country,
       CASE WHEN salary > 10000 THEN 'True' ELSE 'False' END AS bonus_eligibility,
       CASE WHEN date_diff('day', hire_date, DATE '2026-12-31') > 1095 THEN 'True' ELSE 'False' END AS high_potential_flag
FROM hr_employees
