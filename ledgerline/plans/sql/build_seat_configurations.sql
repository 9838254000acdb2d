-- The whole seat map derived from aircraft layouts.
SELECT * FROM {{seat_map}}
