-- Followers and followings per user id seen in the follow edges.
WITH ends AS (
  SELECT followee_id AS user_id, 1 AS fin, 0 AS fout FROM follows
  UNION ALL SELECT follower_id, 0, 1 FROM follows)
SELECT user_id, CAST(sum(fin) AS BIGINT) AS followers, CAST(sum(fout) AS BIGINT) AS followings
FROM ends WHERE user_id IS NOT NULL GROUP BY user_id
