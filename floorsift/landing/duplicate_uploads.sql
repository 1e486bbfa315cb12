SELECT object_id, bucket_name,
    first_value(object_id) OVER (same_bytes ORDER BY modified_at, object_id) AS original_id,
    count(*) OVER same_bytes AS group_size,
    octet_length(body) AS size_bytes
FROM bucket_objects
WHERE object_key LIKE '%.csv' AND octet_length(body) > 0
WINDOW same_bytes AS (PARTITION BY bucket_name, body)
QUALIFY object_id <> original_id
