-- Users active in the 365 days before the run date.
-- uses: activity
SELECT DISTINCT user_id FROM activity WHERE activity_date >= DATE '2024-01-31' - 365
