-- Reference SQL (DuckDB) for article_publish_date, used by the tests. Candidates in order: the
-- article:published_time meta, datePublished in a JSON-LD script, the first time element's
-- datetime, a /yyyy/mm/dd/ or /yyyymmdd/ URL segment; the first valid ISO value wins (UTC).
WITH pub_p AS (
  SELECT fetch_id, url, html,
         regexp_replace(html,
           '(?is)<!--.*?-->|<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)', ' ', 'g')
           AS clean
  FROM article_pages WHERE status = 200 AND html IS NOT NULL
), pub_raw AS (
  SELECT fetch_id, url,
         list_filter(regexp_extract_all(html, '(?i)<meta(?:\s[^>]*)?>'), lambda t: lower(regexp_replace(
           regexp_extract(t, '(?i)[\s"'']property\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1),
           '^["'']|["'']$', '', 'g')) = 'article:published_time')[1] AS meta_tag,
         list_filter(list_transform(
           list_filter(regexp_extract_all(html, '(?is)<script\b[^>]*>.*?</script\s*>'), lambda s: lower(regexp_replace(
             regexp_extract(regexp_extract(s, '(?is)^(<script\b[^>]*>)', 1),
                            '(?i)[\s"'']type\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1),
             '^["'']|["'']$', '', 'g')) = 'application/ld+json'),
           lambda s: regexp_extract(s, '"datePublished"\s*:\s*"([^"]*)"', 1)), lambda v: v <> '')[1] AS ld,
         regexp_extract_all(clean, '(?i)<time(?:\s[^>]*)?>')[1] AS time_tag,
         regexp_replace(regexp_extract(
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1),
           '/(?:([0-9]{4})/([0-9]{2})/([0-9]{2})|([0-9]{4})([0-9]{2})([0-9]{2}))/', 0), '[^0-9]', '', 'g') AS url_digits
  FROM pub_p
), pub_cands AS (
  SELECT fetch_id, url,
         [{'v': CASE WHEN regexp_extract(meta_tag, '(?i)[\s"'']content\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) <> ''
                     THEN regexp_replace(regexp_extract(meta_tag,
                            '(?i)[\s"'']content\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '^["'']|["'']$', '', 'g') END,
           's': 'meta'},
          {'v': ld, 's': 'jsonld'},
          {'v': CASE WHEN regexp_extract(time_tag, '(?i)[\s"'']datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) <> ''
                     THEN regexp_replace(regexp_extract(time_tag,
                            '(?i)[\s"'']datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '^["'']|["'']$', '', 'g') END,
           's': 'time'},
          {'v': CASE WHEN length(url_digits) = 8 THEN substr(url_digits, 1, 4) || '-' || substr(url_digits, 5, 2)
                                                       || '-' || substr(url_digits, 7, 2) END,
           's': 'url'}] AS c
  FROM pub_raw
), pub_parsed AS (
  SELECT fetch_id, url,
         list_filter(list_transform(c, lambda x: {
           'ts': CASE WHEN regexp_full_match(trim(x.v), '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?')
                      THEN TRY_CAST(trim(x.v) AS TIMESTAMPTZ) END,
           's': x.s}), lambda y: y.ts IS NOT NULL)[1] AS w
  FROM pub_cands
)
