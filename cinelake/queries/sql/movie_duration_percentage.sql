-- Integer arithmetic rounds exactly half up.
SELECT duration_class AS duration,
       ((count(*) * 20000 // sum(count(*)) OVER () + 1) // 2)::DOUBLE / 100 AS percentage
FROM described_rows
GROUP BY duration_class
