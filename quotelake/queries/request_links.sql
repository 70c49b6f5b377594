-- Reference SQL (DuckDB) shared by the link reports' tests.
-- fetch_links: every result link of every status-200 fetch, pos from 0 in document order.
-- request_links: the links of each request's (pair, term, search_date, page) latest status-200 fetch.
WITH ok AS (
  SELECT fetch_id, pair, term, search_date, page, fetched_at, html IS NOT NULL AS has_body,
         regexp_replace(coalesce(html, ''),
           '(?is)<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)', ' ', 'g') AS body
  FROM search_pages WHERE status = 200
), tags AS (
  SELECT ok.*, t.tag, t.i,
         regexp_extract(t.tag, '(?i)[\s"'']href\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) AS href_raw,
         regexp_extract(t.tag, '(?i)[\s"'']class\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) AS class_raw
  FROM ok, (SELECT unnest(regexp_extract_all(ok.body, '(?i)<a(?:\s[^>]*)?>')) AS tag,
                   unnest(generate_series(1, len(regexp_extract_all(ok.body, '(?i)<a(?:\s[^>]*)?>')))) AS i) AS t
), attrs AS (
  SELECT fetch_id, i,
         CASE WHEN href_raw = '' THEN NULL WHEN left(href_raw, 1) IN ('"', '''')
              THEN substr(href_raw, 2, length(href_raw) - 2) ELSE href_raw END AS href,
         CASE WHEN class_raw = '' THEN NULL WHEN left(class_raw, 1) IN ('"', '''')
              THEN substr(class_raw, 2, length(class_raw) - 2) ELSE class_raw END AS cls
  FROM tags
), fetch_links AS (
  SELECT ok.fetch_id, ok.pair, ok.term, ok.search_date, ok.page, ok.fetched_at, ok.has_body,
         row_number() OVER (PARTITION BY a.fetch_id ORDER BY a.i) - 1 AS pos,
         replace(replace(replace(replace(replace(a.href, '&quot;', '"'), '&#39;', ''''),
                 '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS url
  FROM attrs a JOIN ok ON ok.fetch_id = a.fetch_id
  WHERE a.href IS NOT NULL AND list_contains(string_split_regex(trim(coalesce(a.cls, '')), '\s+'), 'WlydOe')
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pair, term, search_date, page
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM ok) WHERE rn = 1
), request_links AS (
  SELECT l.pair, l.term, l.search_date, l.page, f.pos, f.url
  FROM latest l JOIN fetch_links f ON f.fetch_id = l.fetch_id
)
