-- builds on: ageing_spool
SELECT
    customer_state, customer_district, own_status,
    count(*) FILTER (final_collection_status = 'Ontime') AS ontime,
    count(*) FILTER (final_collection_status = '1-5days Delay') AS minor_delay,
    count(*) FILTER (final_collection_status = '> 5days Delay Paid') AS late_paid,
    count(*) FILTER (final_collection_status = '> 5days Delay Unpaid') AS late_unpaid,
    count(*) - ontime - minor_delay - late_paid - late_unpaid AS other_status,
    count(*) AS row_count,
    late_unpaid / row_count AS unpaid_share
FROM ageing_spool
GROUP BY customer_state, customer_district, own_status
