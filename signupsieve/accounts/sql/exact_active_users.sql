-- The true numbers of active users per day, trailing month and trailing year.
-- uses: activity
SELECT
    day AS activity_date,
    count(DISTINCT user_id) FILTER (activity.activity_date = day) AS day_users,
    count(DISTINCT user_id) FILTER (activity.activity_date >= day - 30) AS month_users,
    count(DISTINCT user_id) AS year_users
FROM (SELECT DISTINCT activity_date AS day FROM activity)
JOIN activity ON activity.activity_date BETWEEN day - 365 AND day
GROUP BY day
