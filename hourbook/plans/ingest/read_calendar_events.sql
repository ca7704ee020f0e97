-- uses: page_statuses
SELECT run_id, user_email, page_no, position,
       entry ->> '$.id' AS event_id,
       entry ->> '$.subject' AS subject,
       entry ->> '$.organizer.emailAddress.name' AS organizer_name,
       entry ->> '$.body.content' AS body_content,
       entry ->> '$.start.dateTime' AS start_text,
       entry ->> '$.start.timeZone' AS start_zone,
       entry ->> '$.end.dateTime' AS end_text,
       entry ->> '$.end.timeZone' AS end_zone,
       entry ->> '$.lastModifiedDateTime' AS modified_text,
       from_json(json_extract(entry, '$.categories'), '["VARCHAR"]') AS categories
FROM (
    SELECT run_id, user_email, page_no, unnest(items) AS entry,
           (generate_subscripts(items, 1) - 1)::INTEGER AS position
    FROM page_statuses
)
