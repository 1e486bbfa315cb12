SELECT row_id, file_id, dataset, id, uprn, address, postcode, administrative_area, property_type,
    built_year, habitable_rooms, area AS total_floor_area, flag AS total_floor_area_known,
    surveyed_on, notes
FROM homes
