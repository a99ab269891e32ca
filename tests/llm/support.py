"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th he in er an re on ing tion wh sh ly ble".split(),
    "de": "sch ung keit ein ge ber tz pf ü ä ö ß lich".split(),
    "fi": "kk aa ii uu lla ssä nen vä yö ja ko mi tt".split(),
}

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row key size range place digest winner claim doc findings verdict identity fingerprint node "
    "root copies count body start end ticket pool ids training draw anchor score shard kept"
).split()


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(spark, rows, partitions=3):
    """Build a full-schema documents DataFrame from ``(doc_id, text[, lang])`` tuples."""
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    extra_columns = {name: lit(f"my {name}") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b": create_map(lit("k"), lit(1))})


def make_edge_case_rows():
    """Build rows with nulls, blanks, duplicates, extreme ids, Unicode and one very long text."""
    duplicate_text = generate_text(1, 90)
    other_text = generate_text(2, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, other_text),
        (None, generate_text(3, 60)),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, generate_text(4, 50)),
        (5, duplicate_text),
        (6, other_text),
        (-(2**63), "Word"),
        (2**63 - 1, "ÉCOLE École 東京 🙂 a b c d \x00 ▁x <|endoftext|> <s> it's"),
        (7, generate_text(5, 120_000)),
    ]


def read_sample_rows(data_dir, *extra_columns):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", *extra_columns]
    )
    return list(zip(*table.to_pydict().values()))


def find_connected_components(num_nodes, edges):
    """Return each node's connected component as a set, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return components


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)
