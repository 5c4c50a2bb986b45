-- Traffic, revenue and held records by vendor and tariff.
SELECT vendorid, ratecodeid,
       coalesce(vendor.description, 'Unknown') AS vendor_name, coalesce(rate.description, 'Unknown') AS rate_name,
       count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY vendorid) AS share_of_vendor,
       count(*) FILTER (trim(store_and_fwd_flag, ' ') IN ('Y', 'y')) / count(*) AS held_share
FROM trips
LEFT JOIN data_dictionary vendor ON vendor.category = 'VendorID' AND vendor.code = vendorid
LEFT JOIN data_dictionary rate ON rate.category = 'RatecodeID' AND rate.code = ratecodeid
WHERE trip_distance > 0 AND total_amount > 0
GROUP BY vendorid, ratecodeid, vendor_name, rate_name
