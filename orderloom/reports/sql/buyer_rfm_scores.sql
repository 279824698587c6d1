-- Fifths of the buyers by recency, frequency and value.
-- uses: buyer_activity
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // count(*) OVER ())::INT AS value_score
FROM buyer_activity
