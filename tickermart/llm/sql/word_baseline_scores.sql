WITH tokens AS (
    -- A space, which no word can be, stands for the end of a text.
    SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM ($document_words)
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE doc_id NOT IN (SELECT doc_id FROM held_out) GROUP BY token),
totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
