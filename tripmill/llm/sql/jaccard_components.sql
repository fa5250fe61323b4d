WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS start
    FROM words WHERE len(words) > 0
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle FROM starts
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 75 * (a.size + b.size - overlap)
), reached AS (
    SELECT doc_id, doc_id AS found FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, size AS n_shingles, min(found) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
