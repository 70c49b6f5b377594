, arts AS (
  SELECT row_number() OVER () AS rid, k.pair, k.search_date, k.url, u.publish_date,
         epoch_us(u.publish_date) // 1000 AS ms
  FROM klinks k JOIN usable u ON u.url = k.url
), q AS (
  SELECT pair, time_msc, received_at, bid, ask FROM fx_ticks WHERE (flags & 6) <> 0
), at_ms AS (
  SELECT a.*, t.time_msc AS qms
  FROM arts a ASOF LEFT JOIN (SELECT DISTINCT pair, time_msc FROM q) t ON a.pair = t.pair AND a.ms >= t.time_msc
), best AS (
  SELECT m.rid, arg_max(q.bid, (q.received_at, q.bid, q.ask)) AS bid, arg_max(q.ask, (q.received_at, q.bid, q.ask)) AS ask
  FROM at_ms m JOIN q ON q.pair = m.pair AND q.time_msc = m.qms
  GROUP BY m.rid
)
SELECT m.pair, m.search_date, m.url, m.publish_date, make_timestamp(m.qms * 1000) AS quote_ts, b.bid, b.ask,
       (epoch_us(m.publish_date) - m.qms * 1000) / 1e6 AS staleness_s
FROM at_ms m LEFT JOIN best b ON b.rid = m.rid
