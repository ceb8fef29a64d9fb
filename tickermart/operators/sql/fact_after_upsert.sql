-- The fact after an upsert of `means`.
SELECT f.* FROM weekly_fact f ANTI JOIN means m USING (year_week, name, volume)
UNION ALL
SELECT m.*, TIMESTAMP '2024-02-01' FROM means m SEMI JOIN weekly_fact f USING (year_week, name, volume)
UNION ALL
SELECT m.*, NULL FROM means m ANTI JOIN weekly_fact f USING (year_week, name, volume)
