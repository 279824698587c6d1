-- All pairs of a place are compared, character by character, and matches are followed to the end.
WITH RECURSIVE keyed AS (
    SELECT customer_id, city, lower(country) AS country,
           regexp_replace(lower(customer_name), '[^\pL\p{Nd}]', '', 'g') AS name_key
    FROM core_customer WHERE name_key <> '' AND NOT suffix(customer_name, customer_code)
), matches AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM keyed a JOIN keyed b USING (city, country)
    WHERE abs(length(a.name_key) - length(b.name_key)) <= 1
      AND list_bool_or(list_transform(range(length(a.name_key) + 1), lambda n:
          left(a.name_key, n) = left(b.name_key, n) AND (
              substr(a.name_key, n + 2) IN (substr(b.name_key, n + 1), substr(b.name_key, n + 2))
              OR substr(a.name_key, n + 1) = substr(b.name_key, n + 2))))
), chains AS (
    FROM matches
    UNION
    SELECT c.one, m.other FROM chains c JOIN matches m ON m.one = c.other
)
SELECT customer_id, customer_code, min(other) AS cluster_id, count(*) AS cluster_size
FROM chains JOIN core_customer ON customer_id = one
GROUP BY ALL HAVING cluster_size > 1
