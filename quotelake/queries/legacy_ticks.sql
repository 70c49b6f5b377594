-- Reference SQL (DuckDB) for the tick files of the object dump, used by the tests.
-- ``ticks``: one row per data line of every <pair>/<y>/<m>/<d>/forex.csv (backslashes read as slashes).
WITH o AS (
  SELECT key, replace(key, chr(92), '/') AS k, decode(content) AS body FROM lake_objects
), files AS (
  SELECT key, k, body,
         regexp_extract(k, '^(.*?)([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/forex\.csv$', 1) AS root,
         regexp_extract(k, '([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/forex\.csv$', 1) AS pair,
         regexp_extract(k, '([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/forex\.csv$', 3) AS m,
         regexp_extract(k, '([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/forex\.csv$', 4) AS d,
         try(make_date(CAST(regexp_extract(k, '([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/forex\.csv$', 2) AS INT),
                       CAST(regexp_extract(k, '([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/forex\.csv$', 3) AS INT),
                       CAST(regexp_extract(k, '([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/forex\.csv$', 4) AS INT)))
           AS day
  FROM o WHERE regexp_matches(k, '(^|/)([^/]+)/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/forex\.csv$')
), lines AS (
  SELECT key, root, pair, day, m, d, unnest(string_split(body, chr(10))[2:]) AS line FROM files
), ticks AS (
  SELECT key, root, pair, day, m, d,
         TRY_CAST(trim(string_split(rtrim(line, chr(13)), ',')[1]) AS BIGINT) AS time,
         TRY_CAST(string_split(rtrim(line, chr(13)), ',')[2] AS DOUBLE) AS bid,
         TRY_CAST(string_split(rtrim(line, chr(13)), ',')[3] AS DOUBLE) AS ask
  FROM lines WHERE rtrim(line, chr(13)) <> ''
)
