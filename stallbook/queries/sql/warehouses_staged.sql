SELECT warehouse_id, warehouse_name, place ->> 'city' AS city, place ->> 'street' AS street,
       TRY_CAST(place ->> '$.gps.latitude' AS DOUBLE) AS latitude,
       TRY_CAST(place ->> '$.gps.longitude' AS DOUBLE) AS longitude, last_seen_date
FROM _latest_warehouses
