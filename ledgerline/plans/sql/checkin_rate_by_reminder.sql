-- Check-in rate of distinct appointments by reminder flag.
SELECT reminder_sent, count(*) AS appointments, count(*) FILTER (WHERE checked_in) AS checked_in,
       count(*) FILTER (WHERE checked_in IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE checked_in IS NULL) > 0
            THEN count(*) FILTER (WHERE checked_in) / (count(*) - count(*) FILTER (WHERE checked_in IS NULL)) END AS checkin_rate
FROM (SELECT DISTINCT * FROM appointments) GROUP BY 1
