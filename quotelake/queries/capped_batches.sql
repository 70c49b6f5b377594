, slotted AS (
  SELECT *, row_number() OVER (PARTITION BY pair, search_date, round ORDER BY first_rank) AS slot FROM ranks
)
SELECT pair, search_date, term_idx, page, pos, url, domain,
       CAST(dense_rank() OVER (PARTITION BY pair, search_date ORDER BY round, (slot - 1) // 20) AS INTEGER)
         AS batch_no
FROM slotted
