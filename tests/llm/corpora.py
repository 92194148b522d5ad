"""Small synthetic test corpora. Malformed texts are intentional."""

import random

import pyarrow as pa
import xxhash

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "rank",
    "variant",
    "suspects",
    "originals",
    "start",
    "key",
    "line",
    "_0",
    "_2",
    "a.b",
)


def table(spark, rows, schema, num_partitions=3):
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def make_documents_df(spark, rows, num_partitions=3):
    return table(spark, rows, DOCUMENT_SCHEMA, num_partitions)


def with_conflicting_columns(rows):
    return rows.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def records(df):
    return df.toArrow().to_pylist()


def index_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in records(df)}


def random_text(seed, num_words, vocab_size=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_texts(
    seed, count, max_span_words, vocabulary=("a", "b", "cé", "D", "ü.")
):
    """Generate (id, text) rows with a small vocabulary, shared spans and irregular whitespace."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(4)):
            source = rng.choice(texts).split() if texts and rng.random() < 0.6 else []
            start = rng.randrange(len(source) + 1)
            words += source[start : start + max_span_words] or rng.choices(
                vocabulary, k=max_span_words
            )
        texts.append(
            "".join(word + rng.choice([" "] * 12 + ["\n", " \t"]) for word in words)
        )
    ids = rng.sample(range(-count, 10 * count), count)
    return list(zip(ids, texts))


def make_edge_case_rows(first_id):
    """Return (id, text) rows with null, blank, very short and long repetitive texts."""
    texts = [None, "", " \n\t ", "x", "  ", "a " * 3000, "ab" * 2000, "😀 \x00 é" * 40]
    return list(enumerate(texts, first_id))


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {}
    for root in sorted(nodes):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in queue:
            neighbours = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(neighbours, root))
            queue += neighbours
    return roots


def simhash(features):
    hashes = [xxhash.xxh64_intdigest(feature, 42) for feature in features]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def mutate_text(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
    return " ".join(words)
