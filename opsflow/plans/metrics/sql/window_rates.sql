-- Needs a table "picked": labelled samples with the window's span_s and step_s in seconds.
WITH placed AS (
    SELECT *, span_s::BIGINT * 1000000 AS span, step_s::BIGINT * 1000000 AS step,
           unnest(range((us + step - 1) // step * step, us + span, step)) AS t
    FROM picked
),
windows AS (
    SELECT metric, labels, any_value(tags) AS tags, t, span, count(*) - 1 AS gaps,
           sum(CASE WHEN value < earlier THEN value ELSE value - earlier END) AS delta,
           count(*) FILTER (value <> earlier) AS changes,
           arg_min(value, us) AS opening,
           max(us) - min(us) AS covered, min(us) - (t - span) AS to_start, t - max(us) AS to_end
    FROM (SELECT *, lag(value) OVER (PARTITION BY metric, labels, t ORDER BY us) AS earlier FROM placed)
    GROUP BY metric, labels, t, span
    HAVING count(*) > 1
),
extended AS (
    SELECT *,
           CASE WHEN to_start * gaps < 1.1 * covered THEN to_start ELSE covered / gaps / 2 END AS uncapped,
           CASE WHEN delta > 0 AND opening >= 0 THEN least(uncapped, covered * opening / delta)
                ELSE uncapped END AS at_start,
           CASE WHEN to_end * gaps < 1.1 * covered THEN to_end ELSE covered / gaps / 2 END AS at_end
    FROM windows
)
SELECT metric, labels, tags, make_timestamptz(t) AS tick, changes,
       delta * (covered + at_start + at_end) / covered AS increase,
       increase / (span / 1000000) AS rate
FROM extended
