-- Current and archived trips under one schema.
SELECT * REPLACE (vendorid::BIGINT AS vendorid), NULL::VARCHAR AS meter_note, 'current' AS layout
FROM trips
UNION ALL BY NAME
SELECT * REPLACE (
           passenger_count::DOUBLE AS passenger_count,
           CASE WHEN ratecodeid = floor(ratecodeid) THEN try_cast(ratecodeid AS BIGINT) END AS ratecodeid,
           CASE WHEN regexp_full_match(payment_type, ' *[0-9]{1,18} *') THEN payment_type::BIGINT END AS payment_type
       ),
       'archive' AS layout
FROM trips_archive
