SELECT year FROM county_health UNION SELECT 2023
