SELECT md5(product_id) AS product_sk, product_id, category, category_pt, photos_qty, weight_g,
    TRY_CAST(length_cm::HUGEINT * height_cm * width_cm AS BIGINT) AS volume_cm3
FROM stg_products
