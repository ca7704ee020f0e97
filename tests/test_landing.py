import json

import pytest

from hourbook.plans.ingest.sync import sync_calendars
from hourbook.sources.landing import LandingZone
from hourbook.sources.tables import EVENT_PAGES
from hourbook.streaming.sync import continuous_sync
from tests.support import ANN, at, make_directory_pages, entry, page, values

TIME_ZONES_XML = """<?xml version="1.0" encoding="UTF-8" ?>
<!DOCTYPE zones SYSTEM "nowhere.dtd">
<zones><map><mapZone other='Reef > &amp;' territory="1"></mapZone>
    <!-- Withdrawn:
    <mapZone other="Sunrise" territory="001" type="Asia/Dhaka"/>
    --><![CDATA[<mapZone other="Sunrise" territory="001" type="UTC"/>]]>
    <mapZone type="Asia/Tokyo"
        other = "Sunrise" territory="001"/></map><mapZone
        other="Sunrise" territory="001" type="UTC"/>
</zones>
"""


@pytest.mark.parametrize("sync", [sync_calendars, continuous_sync])
def test_sync_reads_json_lines_and_xml_inputs(spark, tmp_path, sync):
    tables = {
        "event_pages": [page(1, 0, [entry("a", zone="Sunrise")])],
        "user_pages": make_directory_pages(ANN),
        "mailbox_settings": [],
        "zone_primary": [],
    }
    for name, rows in tables.items():
        lines = (json.dumps(row, default=str) for row in rows)
        (tmp_path / f"{name}.json").write_text("\n".join(lines))
    (tmp_path / "zone_xml.xml").write_text(TIME_ZONES_XML)

    assert values(
        sync(spark, str(tmp_path)), "event_id", "start_date", "updated_at"
    ) == [("a", at("2025-01-15 00:00"), at("2025-01-15 01:00"))]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="event_pages"):
        LandingZone(spark, str(tmp_path)).read(EVENT_PAGES)
