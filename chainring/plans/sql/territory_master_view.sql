-- Territories under analytical names.
SELECT territory_id, name AS territory_name, country_region_code AS country_code,
       group_name AS territory_group, sales_ytd, sales_last_year, cost_ytd, cost_last_year
FROM sales_territory
