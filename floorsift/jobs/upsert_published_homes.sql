WITH paired AS (
    SELECT uprn, p, h, CASE
        WHEN p.written_at IS NULL THEN 'inserted'
        WHEN h.delivered_at >= p.written_at THEN 'updated'
        ELSE 'kept'
    END AS action
    FROM newest_published AS p FULL JOIN newest_homes AS h USING (uprn)
)
SELECT uprn,
    if(action = 'kept', p.dataset, h.dataset) AS dataset,
    if(action = 'kept', p.total_floor_area, h.area) AS total_floor_area,
    if(action = 'kept', p.written_at, h.delivered_at) AS as_of,
    action
FROM paired
