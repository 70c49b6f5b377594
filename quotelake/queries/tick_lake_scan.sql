SELECT root, pair, day, time, bid, ask FROM ticks
WHERE day IS NOT NULL AND NOT starts_with(m, '0') AND NOT starts_with(d, '0')
  AND time IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
