-- Data rows whose word did not arrive earlier as a control word.
SELECT d.seq, d.word, d.n
FROM word_stream d
WHERE d.channel = 'data'
  AND NOT EXISTS (SELECT 1 FROM word_stream c WHERE c.channel = 'control' AND c.word = d.word AND c.seq < d.seq)
