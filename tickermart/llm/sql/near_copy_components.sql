WITH RECURSIVE sets AS (
    SELECT doc_id,
        list_distinct([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0])
            AS shingles
    FROM ($document_words)
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
