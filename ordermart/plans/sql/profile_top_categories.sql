SELECT product_category_name_english, CAST(revenue AS DOUBLE) AS revenue,
  CAST(row_number() OVER (ORDER BY revenue DESC, product_category_name_english) AS INTEGER) AS revenue_rank
FROM (SELECT coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english, sum(i.price + i.freight_value) AS revenue
      FROM oi i LEFT JOIN pr p ON p.product_id = i.product_id LEFT JOIN ct t ON t.product_category_name = p.product_category_name
      GROUP BY 1)
ORDER BY revenue_rank LIMIT 20
