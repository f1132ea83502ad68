-- Every message's value decoded as UTF-8.
SELECT topic, partition, "offset", try(decode(value)) AS text,
       value IS NULL OR try(decode(value)) IS NOT NULL AS is_utf8
FROM topic_messages
