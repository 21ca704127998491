-- Employee rows with a monthly salary below 10000.
SELECT employee_id, salary FROM hr_employees WHERE salary < 10000
