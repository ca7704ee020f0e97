-- The elements of the XML zone map, with the predefined entities decoded.
WITH decoded AS (
    SELECT line_no,
           [replace(replace(replace(replace(replace(
                regexp_extract_all(fragment, '\s' || attribute || '="([^"]*)"', 1)[1],
                '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&')
            FOR attribute IN ['other', 'territory', 'type']] AS found
    FROM zone_xml
    WHERE regexp_full_match(fragment, '\s*<mapZone(\s+\w+="([^"<&]|&\w+;)*")*\s*/>\s*')
)
SELECT line_no, found[1] AS windows_name, found[2] AS territory, found[3] AS iana_name,
       coalesce(territory = '001' AND windows_name <> '' AND iana_name <> '', false) AS worldwide
FROM decoded
