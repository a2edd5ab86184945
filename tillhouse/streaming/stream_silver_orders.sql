SELECT * EXCLUDE (created_at, updated_at, batch_id, source) FROM silver_orders
