-- A batch that passes every key check is stored, exported or read back unchanged.
SELECT * FROM employees
