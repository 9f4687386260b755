-- One row per customer with display name, person-or-store type and territory name.
SELECT c.customer_id, COALESCE(c.first_name || ' ' || c.last_name, c.store_name) AS customer_name,
       CASE WHEN c.person_id IS NOT NULL THEN 'Person' ELSE 'Store' END AS customer_type,
       c.person_type, c.title, c.first_name, c.last_name, c.store_name, c.territory_id,
       t.name AS territory_name, c.account_number
FROM sales_customer c
LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
