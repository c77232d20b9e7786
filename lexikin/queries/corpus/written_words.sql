-- Every word that some query needs the stem of.
SELECT unnest(list_append([t[1] FOR t IN parts], fields[1])) AS word FROM checked_lines
UNION SELECT unnest(string_split(line, chr(9))) FROM gold_lines
UNION SELECT unnest([word1, word2]) FROM pair_requests
UNION SELECT unnest([word1, word2]) FROM prediction_log
