-- The sign-ups of two daily runs. The first knows only the days before it, the second everything.
-- uses: pictured_registrations
SELECT
    *,
    TIMESTAMPTZ '2024-01-30 00:00:00+00' AS known_before,
    DATE '2024-01-30' - 365 AS active_from,
    DATE '2024-01-29' AS active_until
FROM pictured_registrations
WHERE registration_day BETWEEN DATE '2023-11-01' AND DATE '2024-01-29'
UNION ALL
SELECT *, TIMESTAMPTZ 'infinity', DATE '2024-01-31' - 365, DATE 'infinity'
FROM pictured_registrations
WHERE registration_day >= DATE '2023-11-02'
