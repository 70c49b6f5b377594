-- Links of fetched requests with the term position from the lowest valid spec of their pair and
-- the domain of their URL (same rules as url_domain, over the link URLs).
, first_spec AS (
  SELECT pair, terms FROM valid v WHERE spec_id = (SELECT min(spec_id) FROM valid w WHERE w.pair = v.pair)
), spec_terms AS (
  SELECT pair, terms[k] AS term, CAST(min(k - 1) AS INTEGER) AS term_idx
  FROM first_spec, unnest(generate_series(1, len(terms))) AS t(k) GROUP BY ALL
), lh AS (
  SELECT DISTINCT url,
         lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1), '')) AS host
  FROM request_links
), lsfx AS (SELECT DISTINCT lower(trim(suffix)) AS s FROM public_suffixes),
lm AS (
  SELECT lh.url, max(len(string_split(lsfx.s, '.'))) AS k
  FROM lh JOIN lsfx ON ends_with(lh.host, '.' || lsfx.s) GROUP BY lh.url
), ldom AS (
  SELECT lh.url,
         CASE WHEN lh.host IS NULL THEN ''
              WHEN regexp_full_match(lh.host, '[0-9]{1,3}(\.[0-9]{1,3}){3}') THEN lh.host
              WHEN len(string_split(lh.host, '.')) = 1 THEN lh.host
              ELSE string_split(lh.host, '.')[len(string_split(lh.host, '.')) - coalesce(lm.k, 1)]
         END AS domain
  FROM lh LEFT JOIN lm ON lm.url = lh.url
), fl AS (
  SELECT r.pair, r.search_date, st.term_idx, CAST(r.page AS INTEGER) AS page, CAST(r.pos AS INTEGER) AS pos,
         r.url, d.domain
  FROM request_links r JOIN spec_terms st ON st.pair = r.pair AND st.term = r.term
  JOIN ldom d ON d.url = r.url
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pair, search_date, domain ORDER BY term_idx, page, pos) AS round,
         min((term_idx, page, pos)) OVER (PARTITION BY pair, search_date, domain) AS first
  FROM fl
), ranks AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY pair, search_date ORDER BY first) AS INTEGER) AS first_rank
  FROM ranked
)
