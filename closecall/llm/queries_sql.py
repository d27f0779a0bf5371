"""DuckDB reference SQL for the corpus queries that SQL can express. Used only by tests."""

EXACT_DEDUP = r"""
WITH texts AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
), grouped AS (
    SELECT doc_id,
           first_value(doc_id) OVER (copies ORDER BY n_code_points DESC, doc_id) AS keep_id,
           count(*) OVER copies AS group_size,
           sha256(normalised) AS text_sha256
    FROM texts
    WINDOW copies AS (PARTITION BY normalised)
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM grouped
"""

URL_VERDICTS = r"""
WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path,
       rules.host || rules.path AS rule,
       coalesce(rules.verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules
  ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""
