-- Logins of users who are not softblocked but have used a fraud address.
-- uses: successful_logins, fraud_ip_addresses, block_events
SELECT
    user_id,
    count(*) AS all_logins,
    count(*) FILTER (is_fraud) AS fraud_logins,
    count(DISTINCT ip_address) FILTER (is_fraud) AS fraud_addresses,
    min(event_timestamp) FILTER (is_fraud) AS first_fraud_login_at
FROM (
    SELECT DISTINCT
        user_id, event_timestamp, ip_address,
        ip_address IN (FROM fraud_ip_addresses)
            AND ip_address NOT IN ('', ' ', 'nan', 'NaN', '0.0.0.0') AS is_fraud
    FROM successful_logins
)
WHERE user_id NOT IN (SELECT user_id FROM block_events WHERE reason = 'softblock')
GROUP BY user_id
HAVING fraud_logins > 0
