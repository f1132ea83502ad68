-- Matches of (previous action, action) against the rule in force at the action's time.
WITH toks AS (
  SELECT seq, logged_at, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM action_log
), actions AS (
  SELECT seq, logged_at, CAST(t[1] AS BIGINT) AS user_id, t[2] AS action
  FROM toks WHERE len(t) >= 2 AND (regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL)
), p AS (
  SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev_action,
         row_number() OVER (PARTITION BY user_id ORDER BY seq) AS i
  FROM actions
), r AS (
  SELECT p.*, rules.rule_id, rules.first_action, rules.second_action
  FROM p ASOF JOIN action_rules rules ON p.logged_at >= rules.valid_from
)
SELECT seq, user_id, rule_id, first_action, second_action
FROM r WHERE i > 1 AND prev_action = first_action AND action = second_action
