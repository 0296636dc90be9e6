-- The distinct moments at which each dated order reached a stage.
SELECT order_id, unnest(list_distinct([reach_created, reach_approved, reach_shipped, reach_delivered])) AS event_at
FROM order_lifecycle_reach WHERE reach_created IS NOT NULL
