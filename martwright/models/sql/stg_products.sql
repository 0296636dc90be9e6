SELECT product_id, category_name AS category_pt, name_length, description_length, photos_qty, weight_g,
    length_cm, height_cm, width_cm, coalesce(category_name_english, category_name, 'unknown') AS category
FROM newest_products LEFT JOIN newest_category_translation USING (category_name)
