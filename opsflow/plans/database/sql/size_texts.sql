-- Needs a table "sizes" with a column bytes.
SELECT bytes, arg_min(figure || ' ' || ['bytes', 'kB', 'MB', 'GB', 'TB'][step + 1], step) AS text
FROM (SELECT bytes, step, floor(bytes / 1024 ** step + 0.5)::BIGINT AS figure
      FROM (SELECT bytes, unnest(range(5)) AS step FROM sizes))
WHERE figure < 10240 OR step = 4
GROUP BY bytes
