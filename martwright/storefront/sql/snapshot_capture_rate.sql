WITH timed AS (
    SELECT *, date_trunc('day', min(valid_from) OVER ())::TIMESTAMP AS origin,
        origin + to_days(30 * greatest(1, ceil(date_diff('second', origin, valid_from) / 2592000))::INT) AS snapshot_at
    FROM address_history
), counted AS (
    SELECT count(*) AS versions, count(*) FILTER (valid_to IS NULL OR valid_to > snapshot_at) AS captured
    FROM timed GROUP BY customer_unique_id
)
SELECT count(*) AS people, coalesce(sum(versions - 1), 0)::BIGINT AS true_moves,
    coalesce(sum(captured - 1), 0)::BIGINT AS captured_moves, count(*) FILTER (captured > 1) AS people_with_history,
    captured_moves / nullif(true_moves, 0) AS capture_rate
FROM counted
