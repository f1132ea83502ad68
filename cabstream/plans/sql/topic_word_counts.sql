-- Valid words-topic messages per name.
WITH w AS (
  SELECT partition, "offset", string_split(try(decode(value)), ',') AS f
  FROM topic_messages
  WHERE topic = 'words' AND value IS NOT NULL AND try(decode(value)) IS NOT NULL
), words AS (
  SELECT partition, "offset", CAST(f[1] AS INTEGER) AS id, f[2] AS name
  FROM w WHERE len(f) = 2 AND (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
)
SELECT name, count(*) AS cnt FROM words GROUP BY name
