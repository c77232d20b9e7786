-- let corpus = corpus_beside_feed
WITH batches AS (
    SELECT DISTINCT 'feed' AS run, feed_id AS line_id, batch_no FROM arc_feed
), sightings AS (
    SELECT run, line_id, word FROM tokens
    UNION ALL
    SELECT run, line_id, fields[1] FROM checked_lines WHERE reason IS NULL
), entries AS (
    SELECT word, if(bool_and(run = 'feed'), min(batch_no), NULL) AS added_batch
    FROM sightings
    LEFT JOIN batches USING (run, line_id)
    GROUP BY word
)
SELECT line_id AS feed_id, token_no::INTEGER AS token_no, word, lexeme, added_batch
FROM tokens
JOIN entries USING (word)
WHERE run = 'feed'
