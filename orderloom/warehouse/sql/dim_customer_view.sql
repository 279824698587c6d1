-- The customers without their audit columns.
SELECT * EXCLUDE (created_at, updated_at) FROM core_customer
