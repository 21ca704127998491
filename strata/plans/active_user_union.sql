-- Distinct user ids active in follows, posts or comments.
SELECT follower_id AS user_id FROM follows UNION SELECT followee_id FROM follows
UNION SELECT user_id FROM posts UNION SELECT user_id FROM comments
