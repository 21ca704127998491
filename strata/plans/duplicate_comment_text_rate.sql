-- Per commenter: comments, distinct normalized texts and repeats.
SELECT user_id, CAST(count(*) AS BIGINT) AS comments,
       CAST(count(DISTINCT lower(trim(text))) AS BIGINT) AS distinct_texts,
       CAST(count(*) - count(DISTINCT lower(trim(text))) AS BIGINT) AS duplicates
FROM comments GROUP BY user_id
