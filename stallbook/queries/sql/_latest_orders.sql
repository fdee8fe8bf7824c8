SELECT * FROM orders_stats
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC, _source_file DESC) = 1
