-- Every chain of later steps is tried for every login.
WITH toks AS (
  SELECT seq, logged_at, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM action_log
), a AS (
  SELECT seq, logged_at, TRY_CAST(t[1] AS BIGINT) AS user_id, t[2] AS action FROM toks
  WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL
), login AS (SELECT *, logged_at + INTERVAL 24 HOUR AS due, (logged_at AT TIME ZONE 'UTC')::DATE AS day FROM a WHERE action = 'login'),
viewed AS (SELECT l.day, l.due, l.user_id, v.seq, v.logged_at FROM login l JOIN a v ON v.user_id = l.user_id AND v.seq > l.seq AND v.action = 'view'),
booked AS (SELECT DISTINCT p.day, p.due, p.user_id, b.seq, b.logged_at FROM viewed p JOIN a b ON b.user_id = p.user_id AND b.seq > p.seq AND b.action = 'book'),
paid AS (SELECT DISTINCT p.day, p.due, p.user_id, b.seq, b.logged_at FROM booked p JOIN a b ON b.user_id = p.user_id AND b.seq > p.seq AND b.action = 'pay'),
reached AS (
  SELECT day, user_id, 1 AS step FROM login
  UNION ALL SELECT day, user_id, 2 FROM viewed WHERE logged_at <= due
  UNION ALL SELECT day, user_id, 3 FROM booked WHERE logged_at <= due
  UNION ALL SELECT day, user_id, 4 FROM paid WHERE logged_at <= due
)
SELECT d.day, s.step, s.action, count(DISTINCT r.user_id) AS users
FROM (SELECT DISTINCT day FROM login) d CROSS JOIN (VALUES (1, 'login'), (2, 'view'), (3, 'book'), (4, 'pay')) s(step, action)
LEFT JOIN reached r ON r.day = d.day AND r.step = s.step GROUP BY ALL
