, arts AS (
  SELECT DISTINCT k.pair, k.url, u.publish_date, epoch_us(u.publish_date) // 1000 AS ms
  FROM klinks k JOIN usable u ON u.url = k.url
), q AS (
  SELECT pair, time_msc, arg_max((bid + ask) / 2, (received_at, bid, ask)) AS mid
  FROM fx_ticks WHERE (flags & 6) <> 0 GROUP BY pair, time_msc
), h AS (
  SELECT a.*, CAST(m AS INTEGER) AS horizon_min, a.ms + m * 60000 AS until FROM arts a, unnest([5, 60, 1440]) AS t(m)
), b AS (
  SELECT h.*, q.mid AS mid_before FROM h ASOF LEFT JOIN q ON h.pair = q.pair AND h.ms >= q.time_msc
), c AS (
  SELECT b.*, CASE WHEN q.time_msc > b.ms THEN q.mid END AS mid_after
  FROM b ASOF LEFT JOIN q ON b.pair = q.pair AND b.until >= q.time_msc
)
SELECT pair, url, horizon_min, publish_date, mid_before, mid_after,
       CASE WHEN mid_before <> 0 THEN mid_after / mid_before - 1 END AS ret
FROM c
