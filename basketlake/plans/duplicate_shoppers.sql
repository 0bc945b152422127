-- Document keys (digits of document_no) held by two or more current shopper ids.
WITH cur AS (
  SELECT * FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), keyed AS (
  SELECT regexp_replace(document_no, '[^0-9]', '', 'g') AS document_key,
         customer_id, signup_at, lower(trim(full_name)) AS name
  FROM cur
)
SELECT document_key,
       list(customer_id ORDER BY customer_id) AS customer_ids,
       (list(customer_id ORDER BY signup_at, customer_id))[1] AS survivor_id,
       list(name ORDER BY customer_id) AS names
FROM keyed
WHERE document_key IS NOT NULL AND document_key <> ''
GROUP BY document_key
HAVING count(*) >= 2
