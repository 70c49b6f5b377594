-- Reference SQL (DuckDB) for article_authors, used by the tests: author meta contents, then the
-- text of rel=author links; entities decoded, a leading 'By ' dropped, split on commas and ' and ',
-- repeats removed keeping the first.
WITH p AS (
  SELECT fetch_id, url,
         regexp_replace(html,
           '(?is)<!--.*?-->|<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)', ' ', 'g')
           AS clean
  FROM article_pages WHERE status = 200 AND html IS NOT NULL
), attrs AS (
  SELECT fetch_id, url,
         list_transform(regexp_extract_all(clean, '(?i)<meta(?:\s[^>]*)?>'), lambda t: {
           'name': regexp_extract(t, '(?i)[\s"'']name\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1),
           'content': regexp_extract(t, '(?i)[\s"'']content\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)}) AS metas,
         list_transform(regexp_extract_all(clean, '(?is)<a\s[^>]*>.*?</a\s*>'), lambda a: {
           'rel': regexp_extract(regexp_extract(a, '(?is)^(<a\s[^>]*>)', 1),
                                 '(?i)[\s"'']rel\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1),
           'text': trim(regexp_replace(regexp_replace(regexp_extract(a, '(?is)^<a\s[^>]*>(.*?)</a\s*>$', 1),
                                                      '<[^>]*>', '', 'g'), '\s+', ' ', 'g'))}) AS anchors
  FROM p
), unq AS (
  SELECT fetch_id, url,
         list_transform(list_filter(metas, lambda m: lower(regexp_replace(m.name, '^["'']|["'']$', '', 'g')) = 'author'
                                         AND m.content <> ''),
                        lambda m: CASE WHEN left(m.content, 1) IN ('"', '''')
                                       THEN substr(m.content, 2, length(m.content) - 2) ELSE m.content END)
         || list_transform(list_filter(anchors, lambda a: list_contains(
                string_split_regex(trim(lower(CASE WHEN left(a.rel, 1) IN ('"', '''')
                                                   THEN substr(a.rel, 2, length(a.rel) - 2) ELSE a.rel END)), '\s+'),
                'author')), lambda a: a.text) AS cands
  FROM attrs
), decoded AS (
  SELECT fetch_id, url,
         list_transform(cands, lambda c: replace(replace(replace(replace(replace(replace(
           list_reduce(list_prepend(c, regexp_extract_all(c, '&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};')),
             lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X')
                                                     THEN CAST('0x' || substr(e, 4, length(e) - 4) AS INTEGER)
                                                     ELSE CAST(substr(e, 3, length(e) - 3) AS INTEGER) END))),
           '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&copy;', '©'), '&middot;', '·'), '&amp;', '&')) AS dec
  FROM unq
), names AS (
  SELECT fetch_id, url,
         flatten(list_transform(dec, lambda c: list_filter(
           list_transform(string_split_regex(regexp_replace(trim(c), '(?i)^by\s+', ''), ',|\s+and\s+'),
                          lambda x: trim(x)),
           lambda x: x <> ''))) AS n
  FROM decoded
)
