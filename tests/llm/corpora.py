"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from textvane.execution import create_small_df

SYLLABLES = ("ba", "ke", "lu", "mi", "no", "pa", "re", "su", "ta", "vo", "wé", "za")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "label weight score predicted fingerprint component_id row key size rate copies copy seed name ids spans cuts "
    "n_words kept license notices queue count n rank"
).split()


def generate_prose(n_words, seed):
    """Generate sentences of synthetic words; texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "two words",
    "  padded\t\ttext with\u00a0no-break and\u2003wide spaces \n",
    "ÉCOLE école İstanbul ß 😀😀 漢字 \ufeffmark nul\x00byte <|endoftext|> e\u0301 \u0301",
    "#*$%&|<> !!! ... ?",
    "line\nline\n\n\n \n \nline\r\nline",
    "echo " * 500,
    "x" * 30_000,
    generate_prose(200_000, "very long"),
]


def create_documents_df(spark, texts, sources=None):
    """Create a documents DataFrame from an id-to-text dict, (id, text) pairs, or a list of texts."""
    pairs = list(texts.items()) if isinstance(texts, dict) else list(texts)
    pairs = pairs if pairs and isinstance(pairs[0], tuple) else list(enumerate(pairs))
    sources = sources or ["web"]
    rows = [
        (
            doc_id,
            text,
            None,
            sources[i % len(sources)],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(pairs)
    ]
    return create_small_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
        | {"odd.name": create_map()}
    )


def create_labels_df(spark, labels):
    return create_small_df(spark, enumerate(labels), "doc_id long, label int")


def stored(data_dir, table_name, column):
    """Read one column of a test table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
