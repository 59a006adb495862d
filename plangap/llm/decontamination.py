"""Benchmark contamination detection using a prefix-filtered set join in pure Spark SQL.

Each window of a benchmark item is a set of shingles. A document can contain the window only if it
contains all of them, so the prefix filter needs just one: the shingle that is rarest in the
corpus. That shingle is the join key. Its offset within the window determines the candidate
position in the document, where the words are then compared exactly.

The corpus is scanned twice, to count shingles and to find matches. Its text and shingles are
never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plangap.llm.rows import ROW_KEY
from plangap.sources.workspace import stage

_SHINGLE_WORDS = 3
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Java regex matches listed characters with one table lookup, but would test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Estimated memory per window: 64 bytes, plus the text and 16 bytes for each word and item id.
_WINDOW_BYTES_SQL = """64 + 16 * (size(passage) + size(items))
    + octet_length(concat_ws('', passage, CAST(items AS array<string>)))"""

# Folds over the sorted spans, counting each covered word once even where spans overlap.
_COVERED_WORDS_SQL = """aggregate(
    spans, named_struct('n', 0L, 'reach', 0),
    (seen, span) -> named_struct(
        'n', seen.n + greatest(span.end - greatest(span.start, seen.reach), 0),
        'reach', greatest(span.end, seen.reach)),
    seen -> seen.n)"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Find where each document matches `window_words` consecutive words of a benchmark item.

    Returns doc_id, text_hash, n_words, `spans` (start and exclusive end of every match, as
    zero-based word positions), `n_hit` (the number of words covered) and the sorted `item_ids`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
    shorter than a window forms a single window. Windows are broadcast in blocks of about
    `block_bytes`, one at a time; more blocks require more scans but do not change the result.

    Texts are never truncated. A null or empty text has no words, and a null or empty item has no
    windows. Rows are deduplicated on id and text, and a null id is treated like any other. Items
    that share an id are listed once; an item with a null id still matches but is not listed. An
    empty benchmark produces no matches, and an empty corpus no rows. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    windows = stage(_windows(benchmark, window_words))
    n_bytes, widths = windows.selectExpr(
        f"sum({_WINDOW_BYTES_SQL})", "collect_set(width)"
    ).first()
    n_blocks = -(-(n_bytes or 1) // block_bytes)
    doc_shingles = _document_shingles(docs, sorted(widths) or [_SHINGLE_WORDS])
    blocks = [
        windows.filter(f"pmod(xxhash64(passage), {n_blocks}) = {n}")
        for n in range(n_blocks)
    ]
    # A query holds all its broadcasts in memory at once, so stage each additional block separately.
    staged_matches = [
        stage(_find_window_matches(doc_shingles, block).filter("span IS NOT NULL"))
        for block in blocks[1:]
    ]
    matches = reduce(
        DataFrame.union, staged_matches, _find_window_matches(doc_shingles, blocks[0])
    )
    return (
        matches.groupBy(*ROW_KEY, "n_words")
        .agg(
            F.expr("sort_array(collect_set(span)) AS spans"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(items)))) AS item_ids"
            ),
        )
        .withColumn("n_hit", F.expr(_COVERED_WORDS_SQL))
    )


def _words() -> Column:
    text = F.coalesce("text", F.lit(""))
    # `lower` is much cheaper than `translate`, but it also changes non-ASCII characters.
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    lowered = F.when(is_ascii, F.lower(text)).otherwise(translated)
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("words")


def _hash_shingle(words_col: str, start_col: str) -> Column:
    """Hash `width` words starting at the index in `start_col`. Nulls do not affect the hash."""
    parts = (
        f"if(width > {n}, get({words_col}, {start_col} + {n}), NULL)"
        for n in range(_SHINGLE_WORDS)
    )
    return F.expr(f"xxhash64({', '.join(parts)})")


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window as `passage`, with its `items` and shingle `width`."""
    starts = f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1)))"
    return (
        benchmark.select("item_id", _words())
        .withColumn("start", F.expr(starts))
        .groupBy(F.expr(f"slice(words, start, {window_words}) AS passage"))
        .agg(F.expr("sort_array(collect_set(item_id)) AS items"))
        .withColumn("width", F.expr(f"least(size(passage), {_SHINGLE_WORDS})"))
        .filter("width > 0")
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one row per word position (`place`) and shingle width.

    Position 0 is emitted even for a document with no words. The rows exist only within one
    whole-stage codegen stage, where they share their document's `words` array.
    """
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words())
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "place", F.expr("explode(sequence(0, greatest(size(words) - width, 0)))")
        )
        .withColumn("shingle", _hash_shingle("words", "place"))
    )


def _select_rarest_shingles(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each window's rarest shingle as `prefix`, with its word offset as `lead`.

    A window with a shingle that is absent from the corpus cannot match, and is dropped.
    """
    offsets = windows.withColumn(
        "lead", F.expr("explode(sequence(0, size(passage) - width))")
    )
    window_shingles = offsets.withColumn("shingle", _hash_shingle("passage", "lead"))
    shingle_keys = F.broadcast(window_shingles.select("shingle").distinct())
    counts = (
        doc_shingles.join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    return stage(
        window_shingles.join(stage(counts), "shingle", "left")
        .groupBy("passage", "items")
        .agg(F.expr("min(struct(zeroifnull(count) AS uses, shingle, lead)) AS rarest"))
        .filter("rarest.uses > 0")
        .select(
            "passage", "items", F.col("rarest.shingle").alias("prefix"), "rarest.lead"
        )
    )


def _find_window_matches(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per window match, and at least one row per document."""
    # The document must be long enough, and have room for the window on both sides of the shingle.
    length_bound = "size(words) >= size(passage)"
    positional_bound = "place >= lead AND size(words) - place >= size(passage) - lead"
    is_exact_match = "slice(words, place - lead + 1, size(passage)) = passage"
    join_condition = F.expr(
        f"shingle = prefix AND if({length_bound} AND {positional_bound}, {is_exact_match}, false)"
    )
    span = "named_struct('start', place - lead, 'end', place - lead + size(passage))"
    return (
        doc_shingles.join(
            F.broadcast(_select_rarest_shingles(doc_shingles, windows)),
            join_condition,
            "left",
        )
        .filter("place = 0 OR lead IS NOT NULL")
        .selectExpr(
            *ROW_KEY,
            "bigint(size(words)) AS n_words",
            f"if(lead IS NOT NULL, {span}, NULL) AS span",
            "items",
        )
    )
