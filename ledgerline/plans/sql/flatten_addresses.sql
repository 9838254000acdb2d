-- Addresses with each line break replaced by a comma and a blank.
SELECT passport_number, passport_country, regexp_replace(address, '\r?\n', ', ', 'g') AS address
FROM (SELECT DISTINCT * FROM passengers) WHERE address IS NOT NULL
