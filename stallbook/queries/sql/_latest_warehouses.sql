SELECT id AS warehouse_id, name AS warehouse_name, TRY_CAST(address AS JSON) AS place,
       TRY_CAST(snapshot_date AS DATE) AS last_seen_date
FROM warehouses
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_seen_date DESC, _loaded_at DESC, _source_file DESC) = 1
