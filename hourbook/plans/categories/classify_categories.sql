SELECT category_id, name, contains(lower(name), '[project]')::INTEGER AS is_project,
       contains(lower(name), '[activity]')::INTEGER AS is_activity
FROM calendar_category
