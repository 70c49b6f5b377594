SELECT pair, url, count(*) AS n_links, list_sort(list_distinct(list(term))) AS terms,
       min(search_date) AS first_day, max(search_date) AS last_day
FROM request_links GROUP BY pair, url HAVING count(*) > 1
