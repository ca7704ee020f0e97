"""Property-based test that a batch merge matches sequential upserts in plain Python."""

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from hourbook.plans.maintenance.batches import apply_batch
from tests.support import make_event, sort_rows, staged, stored, values, write_tables

STORED_EVENTS = [
    make_event("a", "2024-01-10", categories=["Work", "Home"]),
    make_event("b", "2024-02-10", categories=["Work"], is_deleted=True),
]
COMPARED_COLUMNS = ("event_id", "start_date", "subject", "is_deleted")

edits = st.fixed_dictionaries(
    {
        "event_id": st.sampled_from(["a", "b", "A", "c", None]),
        "start": st.sampled_from(["2024-01-10", "2024-02-10", "2024-03-10", None]),
        "subject": st.sampled_from(["One", "", None]),
        "is_deleted": st.booleans(),
        "categories": st.none()
        | st.lists(st.sampled_from(["WORK ", "Home", "new", "New"])),
    }
)
batches = st.lists(st.lists(edits, min_size=3, max_size=10), min_size=2, max_size=2)


def keys(category_names):
    return sorted({name.rstrip(" ").lower() for name in category_names or ()})


@given(batches)
@settings(max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate])
def test_batch_merge_matches_sequential_upserts(spark, tmp_path_factory, batches):
    store_dir = str(tmp_path_factory.mktemp("store"))
    expected_by_id = {row["event_id"]: row for row in STORED_EVENTS}
    for batch in batches:
        versions = [staged(arrival_no, **edit) for arrival_no, edit in enumerate(batch)]
        for version in versions:
            if version["event_id"] and version["start_date"]:
                expected_by_id[version["event_id"]] = version

        data_dir = write_tables(
            tmp_path_factory.mktemp("in"),
            **stored(STORED_EVENTS),
            staged_events=versions
        )
        merged_rows = values(
            apply_batch(spark, data_dir, store_dir=store_dir),
            *COMPARED_COLUMNS,
            "categories"
        )

        assert [
            (*row[:-1], keys(row[-1] and row[-1].split(", "))) for row in merged_rows
        ] == (
            sort_rows(
                (*(row[column] for column in COMPARED_COLUMNS), keys(row["categories"]))
                for row in expected_by_id.values()
            )
        )
