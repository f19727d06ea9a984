SELECT category_id, category_name FROM categories
