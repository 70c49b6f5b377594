-- Reference SQL (DuckDB) for article_title, used by the tests: og:title meta content, else the
-- first title element, else the first h1, with tags removed, entities decoded and spaces collapsed.
WITH title_p AS (
  SELECT fetch_id, url,
         regexp_replace(html,
           '(?is)<!--.*?-->|<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)', ' ', 'g')
           AS clean
  FROM article_pages WHERE status = 200 AND html IS NOT NULL
), title_og AS (
  SELECT *, list_filter(regexp_extract_all(clean, '(?i)<meta(?:\s[^>]*)?>'), lambda t: lower(
           CASE WHEN regexp_extract(t, '(?i)[\s"'']property\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) = '' THEN NULL
                WHEN left(regexp_extract(t, '(?i)[\s"'']property\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), 1)
                     IN ('"', '''')
                THEN substr(regexp_extract(t, '(?i)[\s"'']property\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), 2,
                            length(regexp_extract(t, '(?i)[\s"'']property\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) - 2)
                ELSE regexp_extract(t, '(?i)[\s"'']property\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END)
           = 'og:title') AS og_tags
  FROM title_p
), title_raw AS (
  SELECT fetch_id, url, og_tags[1] AS og_tag,
         regexp_extract(og_tags[1], '(?i)[\s"'']content\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) AS og_raw,
         CASE WHEN regexp_matches(clean, '(?is)<title(?:\s[^>]*)?>.*?</title\s*>')
              THEN regexp_extract(clean, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1) END AS t,
         CASE WHEN regexp_matches(clean, '(?is)<h1(?:\s[^>]*)?>.*?</h1\s*>')
              THEN regexp_extract(clean, '(?is)<h1(?:\s[^>]*)?>(.*?)</h1\s*>', 1) END AS h1
  FROM title_og
), title_pick AS (
  SELECT fetch_id, url,
         regexp_replace(coalesce(
           CASE WHEN og_raw IS NULL OR og_raw = '' THEN NULL
                WHEN left(og_raw, 1) IN ('"', '''') THEN substr(og_raw, 2, length(og_raw) - 2)
                ELSE og_raw END, t, h1), '<[^>]*>', '', 'g') AS bare
  FROM title_raw
), title_decoded AS (
  SELECT fetch_id, url,
         list_reduce(list_prepend(bare, regexp_extract_all(bare, '&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};')),
           lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X')
                                                   THEN CAST('0x' || substr(e, 4, length(e) - 4) AS INTEGER)
                                                   ELSE CAST(substr(e, 3, length(e) - 3) AS INTEGER) END))) AS num
  FROM title_pick
), titles AS (
  SELECT fetch_id, url,
         coalesce(trim(regexp_replace(
           replace(replace(replace(replace(replace(replace(num, '&quot;', '"'), '&lt;', '<'), '&gt;', '>'),
                   '&copy;', '©'), '&middot;', '·'), '&amp;', '&'),
           '\s+', ' ', 'g')), '') AS title
  FROM title_decoded
)
