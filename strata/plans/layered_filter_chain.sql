WITH numbers AS (SELECT DISTINCT id FROM layer_ids), names AS (SELECT DISTINCT name FROM layer_ids)
SELECT 'starter' AS chain, 1 AS layer, id, CAST(NULL AS VARCHAR) AS name FROM layer_ids
UNION ALL SELECT 'starter', 2, id, NULL FROM layer_ids WHERE id = 1
UNION ALL SELECT 'numbers', 1, id, NULL FROM numbers
UNION ALL SELECT 'numbers', 2, id, NULL FROM numbers WHERE id = 1
UNION ALL SELECT 'names', 1, NULL, name FROM names
UNION ALL SELECT 'names', 2, NULL, name FROM names WHERE name IN ('xyz', 'abc')
UNION ALL SELECT 'names', 3, NULL, name FROM names WHERE name = 'abc'
