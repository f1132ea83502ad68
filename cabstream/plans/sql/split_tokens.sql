-- Words split at single spaces (trailing empty tokens dropped) with UTF-16 lengths.
WITH t AS (
  SELECT seq, CASE WHEN word = '' THEN ['']
                   WHEN regexp_replace(word, ' +$', '') = '' THEN CAST([] AS VARCHAR[])
                   ELSE string_split(regexp_replace(word, ' +$', ''), ' ') END AS toks
  FROM word_stream
), u AS (
  SELECT seq, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM t
)
SELECT seq, CAST(pos AS INTEGER) AS pos, token,
       CAST(length(token) + length(regexp_replace(token, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM u
