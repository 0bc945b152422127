WITH people AS (
    SELECT customer_id, birth_date, trim(regexp_replace(strip_accents(lower(full_name)), '\s+', ' ', 'g')) AS name
    FROM shoppers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), forms AS (
    SELECT DISTINCT form_id, birth_date, trim(regexp_replace(strip_accents(lower(full_name)), '\s+', ' ', 'g')) AS name
    FROM card_forms
), found AS (
    SELECT form_id, customer_id, levenshtein(f.name, p.name)::INT AS name_distance
    FROM forms f JOIN people p ON year(f.birth_date) = year(p.birth_date)
    WHERE (f.birth_date = p.birth_date OR (month(f.birth_date) = day(p.birth_date) AND day(f.birth_date) = month(p.birth_date)))
      AND f.birth_date <> DATE '1900-01-01' AND p.birth_date <> DATE '1900-01-01'
      AND f.name <> '' AND p.name <> '' AND levenshtein(f.name, p.name) <= 2
)
SELECT form_id, customer_id, name_distance FROM (SELECT DISTINCT form_id FROM forms) LEFT JOIN found USING (form_id)
