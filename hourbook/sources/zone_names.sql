-- One IANA zone per Windows name: the override, else the primary map, else the XML map.
-- uses: xml_zone_entries
SELECT windows_name, zone_name, resolved_by
FROM (
    SELECT 'W. Europe Standard Time', 'Europe/Amsterdam', 'override', 1, 0
    UNION ALL SELECT windows_name, iana_name, 'primary', 2, 0 FROM zone_primary
    UNION ALL SELECT windows_name, iana_name, 'xml', 3, line_no FROM xml_zone_entries
) AS entries(windows_name, zone_name, resolved_by, priority, line_no)
WHERE zone_name IN (SELECT name FROM pg_timezone_names())
QUALIFY row_number() OVER (PARTITION BY windows_name ORDER BY priority, line_no) = 1
