SELECT unnest([
    'category_translation', 'customers', 'sellers', 'products', 'orders', 'order_items', 'order_payments',
    'order_reviews'
]) AS table_name
