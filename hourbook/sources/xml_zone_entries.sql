-- The worldwide entries of the XML zone map.
-- uses: xml_zone_elements
SELECT windows_name, iana_name, line_no FROM xml_zone_elements WHERE worldwide
