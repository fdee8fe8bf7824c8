SELECT product_type_code, market_category_name, count(*) AS n_sku,
       count(*) OVER (PARTITION BY product_type_code) AS categories_of_type,
       count(*) OVER (PARTITION BY market_category_name) AS types_of_category
FROM product_dimension WHERE is_in_catalogue AND market_category_name IS NOT NULL
GROUP BY 1, 2 QUALIFY greatest(categories_of_type, types_of_category) > 1
