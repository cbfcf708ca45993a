-- The listed ranges that hold each sign-up address.
WITH texts AS (
    SELECT DISTINCT true AS is_signup, header.ip_address AS address, '32' AS suffix, NULL AS feed
    FROM registrations
    WHERE header.ip_address IS NOT NULL
    UNION ALL
    SELECT false, pieces[1], coalesce(pieces[2], '32'), feed
    FROM (SELECT string_split(network, '/') AS pieces, feed FROM ip_blocklist)
    WHERE len(pieces) <= 2
),
numbered AS (
    SELECT
        *,
        regexp_full_match(address, '([0-9]{1,3}\.){3}[0-9]{1,3}') AND list_max(octets) <= 255
            AS is_ipv4,
        if(is_ipv4, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4], NULL)
            AS number
    FROM (
        SELECT
            *,
            try_cast(string_split(address, '.') AS BIGINT[]) AS octets,
            try_cast(suffix AS INT) AS prefix
        FROM texts
    )
    WHERE regexp_full_match(suffix, '[0-9]{1,2}') AND prefix <= 32
),
ranges AS (
    SELECT feed, prefix, pow(2, 32 - prefix)::BIGINT AS size, number - number % size AS low
    FROM numbered
    WHERE NOT is_signup
)
SELECT
    address AS ip_address,
    is_ipv4,
    count(DISTINCT (low, size)) FILTER (low IS NOT NULL) AS matched_networks,
    count(DISTINCT ranges.feed) AS matched_feeds,
    max(ranges.prefix) AS longest_prefix
FROM (FROM numbered WHERE is_signup)
LEFT JOIN ranges ON number >= low AND number < low + size
GROUP BY address, is_ipv4
