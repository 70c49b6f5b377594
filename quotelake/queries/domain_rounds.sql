SELECT pair, search_date, term_idx, page, pos, url, domain, CAST(round AS INTEGER) AS round FROM ranks
