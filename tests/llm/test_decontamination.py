"""Tests for benchmark decontamination. The benchmark questions here are synthetic."""

from hourbook.llm.decontamination import build_contamination_report
from hourbook.llm.queries import benchmark_leaks
from hourbook.llm.templates import NAME, NUMBER, UNIT, WORD, Tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    read_table_rows,
)

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and {b} walks {y} {unit} to the same market."
    " How much farther does {c} walk than {d}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Tom", b="Ann", c="Tom", d="Ann", x=12, y=7, unit="km"
)
BENCHMARK_ITEMS = list(
    enumerate(
        [ORIGINAL_QUESTION, "Name the largest ocean of Earth.", "Yes or no?", None, ""],
        1,
    )
)


def report(spark, rows, items=BENCHMARK_ITEMS):
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    report_df = build_contamination_report(documents(spark, rows), benchmark_df)
    return by_id(report_df, "contaminated", "item_ids", "reparameterised")


def test_numbers_names_and_units_become_typed_slots():
    template = Tokens.of(["If Mary Ann pays $1,250.50 for twenty five kg"]).template(
        NAME
    )
    assert template.kinds.tolist() == [
        WORD,
        NAME,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
    ]


def test_flags_copies_and_variants_without_false_positives(spark, as_if_large):
    quantities = {"x": "1,250.5", "y": "forty", "unit": "miles"}
    variant = QUESTION_TEMPLATE.format(
        a="Mary Lou", b="Zoë", c="Mary Lou", d="Zoë", **quantities
    )
    copied = (True, [1], False)
    reparameterised = (True, [1], True)
    clean = (False, [], False)
    expected_by_text = {
        ORIGINAL_QUESTION: copied,
        f"{generate_text(1, 40_000)} Said {ORIGINAL_QUESTION} Then {generate_text(2, 50)}": copied,
        ORIGINAL_QUESTION.upper().replace(" ", " \n"): copied,
        ORIGINAL_QUESTION.title().replace(".", ""): copied,
        ORIGINAL_QUESTION.replace(" and ", " today, while "): copied,
        ORIGINAL_QUESTION[:-36]: copied,
        variant: reparameterised,
        ORIGINAL_QUESTION.lower().replace("12", "9").replace("7", "3"): reparameterised,
        f"name the largest ocean of earth! {ORIGINAL_QUESTION}": (True, [1, 2], False),
        QUESTION_TEMPLATE.format(a="Bo", b="Cy", c="Di", d="Ed", **quantities): clean,
        ORIGINAL_QUESTION[:45]: clean,
        "Yes or no?": clean,
        generate_text(3, 500): clean,
    }
    expected = dict(enumerate(expected_by_text.values())) | {
        doc_id: clean for doc_id, _ in EDGE_CASE_ROWS
    }
    assert report(spark, [*EDGE_CASE_ROWS, *enumerate(expected_by_text)]) == expected


def test_slot_heavy_items_match_on_words_not_slots_alone(spark):
    def join_numbers(numbers):
        return ", ".join(map(str, numbers))

    format_mode_question = "Find the value that occurs most often in class {} among all of these marks: {}.".format
    items = [
        "Convert 3 hours 20 minutes 45 seconds into seconds.",
        f"Find the mean of {join_numbers(range(20))}.",
        format_mode_question(9, join_numbers([1, 2, 3, 4, 5] * 4)),
        "2, 4, 6 or 8?",
    ]
    clean = (False, [], False)
    expected_by_text = {
        "Convert 5 hours 10 minutes 12 seconds into seconds.": (True, [0], True),
        f"{generate_text(1, 50)} 7 kg, so convert 2 days 6 hours 9 minutes into minutes": (
            True,
            [0],
            True,
        ),
        f"Find the mean of {join_numbers(range(50, 70))}.": (True, [1], True),
        format_mode_question(7, join_numbers(range(30, 50))): (True, [2], True),
        items[3]: (True, [3], False),
        "It took 5 hours 10 minutes 12 seconds in all.": clean,
        f"A table of {join_numbers(range(100, 200))}": clean,
        "Take 1, 3, 5 or 7.": clean,
    }
    actual = report(spark, list(enumerate(expected_by_text)), list(enumerate(items)))
    assert actual == dict(enumerate(expected_by_text.values()))


def test_matches_items_with_null_or_duplicate_ids(spark):
    texts = [generate_text(n, 20) for n in range(3)]
    items = [(None, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[2])]
    actual = report(spark, list(enumerate(texts)), items)
    assert actual == {
        0: (True, [], False),
        1: (True, [1], False),
        2: (True, [1, 2], False),
    }


def test_match_cannot_span_two_documents(spark):
    actual = report(spark, [(1, "name the largest"), (2, "ocean of earth")])
    assert not any(contaminated for contaminated, _, _ in actual.values())


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    benchmark_rows = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    items = [(item_id, text.casefold()) for item_id, text in benchmark_rows]
    expected = {
        doc_id: (
            [item_id for item_id, item_text in items if item_text in text.casefold()],
        )
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert by_id(benchmark_leaks(spark, sample_dir), "item_ids") == expected


def test_empty_tables(spark):
    assert report(spark, []) == {}
    assert report(spark, [(1, ORIGINAL_QUESTION)], items=[]) == {1: (False, [], False)}
