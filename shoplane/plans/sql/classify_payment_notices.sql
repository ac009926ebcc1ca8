-- One answer per distinct payment notice: only an exact 'COMPLETE' is accepted.
SELECT DISTINCT notice_id, received_at, custom_int1,
       coalesce(payment_status = 'COMPLETE', false) AS accepted,
       CASE WHEN payment_status = 'COMPLETE' THEN 'OK' ELSE 'Invalid ITN' END AS response
FROM payment_notice
