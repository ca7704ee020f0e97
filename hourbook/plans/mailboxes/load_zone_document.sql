-- uses: xml_zone_elements, read_zone_map
SELECT row_number() OVER (ORDER BY line_no) AS element_no, windows_name, territory, iana_name,
       line_no IN (SELECT line_no FROM read_zone_map) AS chosen
FROM xml_zone_elements
