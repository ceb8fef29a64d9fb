WITH delivered AS ($landing_bars)
SELECT file, date, open, high, low, close, volume, name
FROM delivered
WHERE NOT EXISTS (SELECT 1 FROM delivered WHERE damaged)
