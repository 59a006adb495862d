"""Small test corpora. All words, languages, toxic terms and addresses are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka to mi ru sa ne ho ki ta mo".split(),
    "bb": "schü ben ver ung lich ge stä dor pf ei".split(),
    "cc": "eau vé que oi jè aux lle ré on ça".split(),
}
TOXIC_WORDS = ["zorgblat", "fnurdle", "quxwit", "blarghead", "snivvix"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "?!... 42",
    "ÉCOLE İstanbul ΟΔΟΣ J\u030c ǅ K",
    "no\u00a0break\u2003wide\x1cunit\x00nul\x7fdel\x85next",
    "世界 🙂 e\u0301 \u0301x",
    "It's <|endoftext|> not <|ENDOFTEXT|>, a.b,c... U.S.A., 3.14",
    "x" * 70_000,
]

# Column names used internally by the operators that could also appear in a caller's table.
CONFLICTING_COLUMNS = """text_hash start length ids offset piece_id words place width shingle items fingerprint
    node component component_id score threshold rejected n_bytes count digest block chunk kept host
    path rule verdict row_id targets labels detections file""".split()


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, adding columns that collide with the operators' internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return table(spark, rows, "doc_id long, text string, lang string")


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", "."]) for word in words
    ).capitalize()


def insert_toxic_words(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def generate_edge_case_rows(n_regular: int = 40, seed: int = 1) -> list[tuple]:
    """Generate regular, edge-case and very long documents, with duplicate texts, rows and IDs and a null ID."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.randint(1, 400), rng.choice(list(SYLLABLES)))
        for _ in range(n_regular)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 70_000), texts[0], texts[0]]
    rows = [(3 * index - 7, text) for index, text in enumerate(texts)]
    rows += [
        rows[1],
        (rows[2][0], generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
    ]
    return rng.sample(rows, len(rows))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to its component by propagating the minimum node ID until convergence."""
    components = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if components[src] != components[dst]:
                components[src] = components[dst] = min(
                    components[src], components[dst]
                )
                changed = True
    return components
