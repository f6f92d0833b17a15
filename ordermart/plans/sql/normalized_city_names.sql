SELECT raw_city, strip_accents(replace(replace(replace(lower(regexp_replace(raw_city, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'º', 'o'), 'ª', 'a'), '´', ' ')) AS normalized_city, CAST(count(DISTINCT src) AS INTEGER) AS sources
FROM (SELECT customer_city AS raw_city, 0 AS src FROM sh UNION ALL SELECT seller_city, 1 FROM se
      UNION ALL SELECT geolocation_city, 2 FROM geo) WHERE raw_city IS NOT NULL GROUP BY raw_city
