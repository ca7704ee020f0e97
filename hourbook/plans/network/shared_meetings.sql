-- uses: meeting_copies
SELECT meeting_id, user_name AS organizer, subject, start_date, end_date,
       count(DISTINCT user_email) AS attendees, attendees * min(minutes) AS person_minutes,
       len(list_distinct(flatten(list(c.projects)))) AS projects,
       attendees - count(DISTINCT user_email) FILTER (len(c.projects) > 0) AS untagged_attendees
FROM meeting_copies c
GROUP BY 1, 2, 3, 4, 5
HAVING attendees >= 2
