"""Naive DuckDB SQL implementation of near-duplicate document clustering, used as a reference in tests."""

from string import ascii_lowercase, ascii_uppercase

SHINGLE_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(max(text), '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS w
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), words AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id HAVING 4 * count(*) >= 3 * (min(a.n_shingles + b.n_shingles) - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, (SELECT min(origin) FROM reached WHERE doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
