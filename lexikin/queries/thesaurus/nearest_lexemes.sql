SELECT l1 AS lexeme,
    (row_number() OVER (PARTITION BY l1 ORDER BY round(cosine, 9) DESC, l2))::INTEGER AS rank_no,
    l2 AS neighbour,
    cosine
FROM profile_pairs
WHERE round(cosine, 9) >= 0.1
QUALIFY rank_no <= 10
