SELECT md5(seller_id) AS seller_sk, * FROM stg_sellers
