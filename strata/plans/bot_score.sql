-- Bot score of each recent commenter at 2026-04-01.
WITH recent AS (SELECT * FROM comments WHERE created_at >= TIMESTAMP '2026-03-25 00:00:00'),
u AS (SELECT user_id, min(created_at) AS created_at FROM users GROUP BY user_id),
vol AS (SELECT user_id, count(*) AS total, count(*) - count(DISTINCT lower(trim(text))) AS dups,
               count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-03-31 00:00:00') AS c24
        FROM recent GROUP BY user_id),
fin AS (SELECT followee_id AS user_id, count(*) AS n FROM follows GROUP BY 1),
fout AS (SELECT follower_id AS user_id, count(*) AS n FROM follows GROUP BY 1),
f AS (
  SELECT u.user_id AS commenter_id,
         date_diff('second', u.created_at, TIMESTAMP '2026-04-01 00:00:00') / 86400.0 AS account_age_days,
         CAST(coalesce(fin.n, 0) AS BIGINT) AS followers, CAST(coalesce(fout.n, 0) AS BIGINT) AS followings,
         CAST(vol.total AS BIGINT) AS total_comments_7d, CAST(vol.dups AS BIGINT) AS duplicate_count_7d,
         CAST(vol.c24 AS BIGINT) AS comments_24h
  FROM u JOIN vol ON vol.user_id = u.user_id
  LEFT JOIN fin ON fin.user_id = u.user_id LEFT JOIN fout ON fout.user_id = u.user_id),
s AS (
  SELECT *, followers / (followings + 1) AS ff_ratio,
         duplicate_count_7d / nullif(total_comments_7d, 1) AS dup_rate FROM f)
SELECT *, least(1.0, (CASE WHEN account_age_days < 7 THEN 0.35 ELSE 0.0 END)
                   + (CASE WHEN ff_ratio < 0.2 THEN 0.25 ELSE 0.0 END)
                   + 0.25 * coalesce(dup_rate, 0.0)
                   + (CASE WHEN comments_24h >= 100 THEN 0.15 WHEN comments_24h >= 30 THEN 0.075 ELSE 0.0 END)) AS bot_score,
       least(1.0, (CASE WHEN account_age_days < 7 THEN 0.35 ELSE 0.0 END)
                   + (CASE WHEN ff_ratio < 0.2 THEN 0.25 ELSE 0.0 END)
                   + 0.25 * coalesce(dup_rate, 0.0)
                   + (CASE WHEN comments_24h >= 100 THEN 0.15 WHEN comments_24h >= 30 THEN 0.075 ELSE 0.0 END)) >= 0.60 AS is_botlike
FROM s
