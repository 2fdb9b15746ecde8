WITH occurrences AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
frequencies AS (SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
totals AS (SELECT count(DISTINCT doc_id) AS all_documents, count(*) AS all_terms FROM occurrences),
lengths AS (
    SELECT doc_id, 10 + (90 * count(*) * all_documents) // all_terms AS m
    FROM occurrences, totals GROUP BY doc_id, all_documents, all_terms),
weights AS (
    SELECT term, floor(1000 * ln((2 * all_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM frequencies, totals GROUP BY term, all_documents),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM wanted JOIN frequencies USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
