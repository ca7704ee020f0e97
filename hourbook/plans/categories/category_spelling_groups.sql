WITH RECURSIVE spellings AS (
    SELECT category_id, name, lower(replace(name, ' ', '')) AS text,
           (SELECT count(*) FROM calendar_event_calendar_category l
            WHERE l.category_id = c.category_id) AS links
    FROM calendar_category c
), shortened AS (
    SELECT category_id, place, text[:place - 1] || text[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(text))) AS place FROM spellings)
), near(a, b) AS (
    SELECT x.category_id, y.category_id FROM spellings x JOIN spellings y USING (text)
    UNION SELECT x.category_id, y.category_id FROM shortened x JOIN shortened y USING (place, rest)
    UNION SELECT x.category_id, y.category_id FROM shortened x JOIN spellings y ON rest = text
    UNION SELECT y.category_id, x.category_id FROM shortened x JOIN spellings y ON rest = text
), reach(a, b) AS (
    SELECT a, b FROM near
    UNION SELECT reach.a, near.b FROM reach JOIN near ON near.a = reach.b
)
SELECT own.category_id, own.name, own.links,
       first(member.category_id ORDER BY member.links DESC, member.category_id) AS preferred_id,
       count(*) AS group_size
FROM reach
JOIN spellings own ON own.category_id = a
JOIN spellings member ON member.category_id = b
GROUP BY ALL
HAVING count(*) >= 2
