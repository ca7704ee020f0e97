"""Helpers for building and checking small test corpora."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "count row bytes spans kept shard score node fingerprint length component_id".split()

EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n\v\f\r "),
    (-2, "one"),
    (-1, "Größe 大小 🎂\u00a0no\u2003break \x00 nul"),
    (2**62, "The Same Words In Other Case"),
    (2**62 + 1, "the same words\tin other\n\ncase"),
]


def documents(spark, rows):
    """Build a documents DataFrame from (id, text) rows.

    Duplicate rows, a null id and extra columns are added, none of which should affect results.
    """
    noisy_rows = [*rows, *rows[-2:], (None, "a row without an id")] if rows else []
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in noisy_rows], pa.int64()),
        "text": pa.array([text for _, text in noisy_rows], pa.string()),
        "lang": pa.nulls(len(noisy_rows), pa.string()),
        **{
            name: pa.array([name] * len(noisy_rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def generate_text(seed, num_words):
    """Generate ``num_words`` synthetic words. Texts from different seeds share no long substring."""
    rng = Random(seed)
    syllables = ["ka", "lo", "mé", "nu", "pi", "ro", "sü", "te", "va", "zo"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def by_id(df, *columns):
    """Collect the given columns into a dict keyed by ``df``'s first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    values_by_id = {
        row[df.columns[0]]: tuple(row[name] for name in columns) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def reference_connected_components(node_ids, edges):
    """Map each node to the smallest id in its connected component, computed by merging sets."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
