-- All sign-ups, follows, posts and comments; a missing time is the load time.
SELECT activity, actor_id, object_id, coalesce(created_at, TIMESTAMP '2026-04-01 00:00:00') AS activity_time FROM (
  SELECT 'signup' AS activity, user_id AS actor_id, CAST(NULL AS BIGINT) AS object_id, created_at FROM users
  UNION ALL SELECT 'follow', follower_id, followee_id, created_at FROM follows
  UNION ALL SELECT 'post', user_id, post_id, created_at FROM posts
  UNION ALL SELECT 'comment', user_id, comment_id, created_at FROM comments)
