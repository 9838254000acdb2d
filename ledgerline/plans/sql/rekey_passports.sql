-- Rows changed when passport countries with surrounding blanks are trimmed.
WITH m AS (SELECT DISTINCT passport_number AS old_number, passport_country AS old_country, passport_number AS new_number,
                  regexp_replace(passport_country, '^\s+|\s+$', '', 'g') AS new_country
           FROM passengers WHERE passport_country <> regexp_replace(passport_country, '^\s+|\s+$', '', 'g'))
SELECT 'passengers' AS table_name, m.old_number, m.old_country, m.new_number, m.new_country, count(*) AS rows
FROM (SELECT DISTINCT * FROM passengers) p JOIN m ON p.passport_number = m.old_number AND p.passport_country = m.old_country
GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT 'reservation_passengers', m.old_number, m.old_country, m.new_number, m.new_country, count(*)
FROM (SELECT DISTINCT * FROM reservation_passengers) p JOIN m ON p.passport_number = m.old_number AND p.passport_country = m.old_country
GROUP BY 1, 2, 3, 4, 5
