-- Recency, frequency and monetary scores from competition ranks, current lines.
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
), base AS (
  SELECT customer_id, max(sold_at) AS last_sold_at, count(DISTINCT sale_id)::BIGINT AS receipts,
         sum(quantity * coalesce(unit_price, 0) - discount) AS net
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
), ranked AS (
  SELECT *, rank() OVER (ORDER BY last_sold_at) AS r, rank() OVER (ORDER BY receipts) AS f,
         rank() OVER (ORDER BY net) AS m, count(*) OVER () AS n
  FROM base
)
SELECT customer_id, last_sold_at, receipts, net,
       (1 + floor(5 * (r - 1) / n))::INTEGER AS r_score,
       (1 + floor(5 * (f - 1) / n))::INTEGER AS f_score,
       (1 + floor(5 * (m - 1) / n))::INTEGER AS m_score
FROM ranked
