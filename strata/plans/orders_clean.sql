-- Dated orders with upper-cased customer names ('NA' when unknown).
SELECT o.o_orderkey AS order_id, CAST(o.o_orderdate AS DATE) AS order_date, o.o_custkey AS customer_id,
       coalesce(upper(c.c_name), 'NA') AS customer_name, TIMESTAMP '2002-01-01 00:00:00' AS insert_dts
FROM orders o LEFT JOIN customer c ON c.c_custkey = o.o_custkey
WHERE o.o_orderdate IS NOT NULL
