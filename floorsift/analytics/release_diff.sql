SELECT uprn, CASE
        WHEN p.dataset IS NULL THEN 'added'
        WHEN h.dataset IS NULL THEN 'removed'
        WHEN p.dataset <> h.dataset THEN 'moved'
        WHEN p.total_floor_area <> h.area THEN 'resized'
    END AS change,
    p.dataset AS old_dataset, h.dataset AS new_dataset,
    p.total_floor_area AS old_area, h.area AS new_area
FROM newest_published AS p FULL JOIN newest_homes AS h USING (uprn)
WHERE change IS NOT NULL
