-- Action-log lines that cannot be read.
WITH toks AS (
  SELECT seq, logged_at, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM action_log
), actions AS (
  SELECT seq, logged_at, CAST(t[1] AS BIGINT) AS user_id, t[2] AS action
  FROM toks WHERE len(t) >= 2 AND (regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL)
)
SELECT l.seq, l.line FROM action_log l ANTI JOIN actions a ON l.seq = a.seq
