SELECT store_id, store_name, coalesce(store_type, '') AS store_type FROM stores
