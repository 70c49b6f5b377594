SELECT fetch_id, url, w.ts AS publish_date, w.s AS source FROM pub_parsed
