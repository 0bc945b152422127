-- Current record of every shopper: greatest updated_at per customer_id.
SELECT * FROM shoppers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
