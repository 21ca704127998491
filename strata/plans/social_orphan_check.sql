-- References to users or posts that do not exist.
SELECT 'follows.follower_id' AS child, follower_id AS ref_id, CAST(count(*) AS BIGINT) AS rows FROM follows
  WHERE follower_id IS NOT NULL AND follower_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'follows.followee_id', followee_id, count(*) FROM follows
  WHERE followee_id IS NOT NULL AND followee_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'posts.user_id', user_id, count(*) FROM posts
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'comments.user_id', user_id, count(*) FROM comments
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'comments.post_id', post_id, count(*) FROM comments
  WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL) GROUP BY 2
