-- Roster after deleting Support and restoring one copy of each distinct deleted row.
SELECT *, false AS restored FROM hr_employees WHERE department IS DISTINCT FROM 'Support'
UNION ALL
SELECT DISTINCT *, true AS restored FROM hr_employees WHERE department = 'Support'
