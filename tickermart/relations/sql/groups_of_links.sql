-- The least name that `links`, which holds both directions, connects each of its names to.
WITH RECURSIVE reached AS (
    SELECT name_a AS name, name_a AS other FROM links
    UNION
    SELECT r.name, l.name_b FROM reached r JOIN links l ON l.name_a = r.other
)
SELECT name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY name
