SELECT key, pair, day, time, make_timestamp(time * 1000000) AS ts, bid, ask FROM ticks
