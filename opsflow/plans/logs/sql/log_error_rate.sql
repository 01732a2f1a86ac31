SELECT namespace, pod, make_timestamptz(t) AS tick,
       count(*) AS error_lines, count(*) / 300 AS lines_per_second
FROM (SELECT namespace, pod, ((epoch_us(ts) + 59999999) // 60000000 + unnest(range(5))) * 60000000 AS t
      FROM pod_logs
      WHERE contains(line, 'ERROR'))
GROUP BY namespace, pod, t
