SELECT object_id, bucket_name, object_key,
    CASE WHEN object_key LIKE '%.csv' THEN 'csv' WHEN object_key LIKE '%.xlsx' THEN 'xlsx'
        ELSE 'other' END AS kind,
    octet_length(body) AS size_bytes, modified_at
FROM bucket_objects
