-- Pairs of one user's consecutive actions.
WITH toks AS (
  SELECT seq, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM action_log
), s AS (
  SELECT user_id, action, lag(action) OVER w AS before, row_number() OVER w AS n
  FROM (SELECT seq, TRY_CAST(t[1] AS BIGINT) AS user_id, t[2] AS action FROM toks WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]+'))
  WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY seq)
)
SELECT before AS first_action, action AS second_action, count(*) AS steps, count(DISTINCT user_id) AS users FROM s WHERE n > 1 GROUP BY ALL
