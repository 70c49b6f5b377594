SELECT pair, term_idx, query, search_date, page, pos, url, domain FROM klinks
