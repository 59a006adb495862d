"""License detection using ordered signature rules and an Aho-Corasick keyword prefilter."""

import re
from collections import defaultdict
from functools import cache
from typing import NamedTuple

from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.llm.license_rules import BASE_PHRASES, BASE_PRIORITY, SIGNATURES
from plangap.llm.rows import select_keyed_texts
from plangap.llm.tasks import map_texts

_SHORTHANDS = {"~": r" (\S+ ){0,8}?", "<v>": "( version | ver | ?v ?| )?"}

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


class Rule(NamedTuple):
    """A compiled signature rule. `order` breaks ties, and `label` is None for disclaimers."""

    label: str | None
    priority: float
    order: int
    keyword: str
    pattern: re.Pattern
    is_base: bool


class Detection(NamedTuple):
    """A rule match over the half-open word range [`first_word`, `end_word`)."""

    label: str | None
    first_word: int
    end_word: int
    confidence: float
    is_base: bool
    suppressed: bool


_DETECTION_SCHEMA = """struct<label: string, first_word: long, end_word: long, confidence: double,
    is_base: boolean, suppressed: boolean>"""


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses in each document.

    Returns one row per input row: doc_id, text_hash, n_words, `detections`, `labels` and `score`.
    `detections` lists all matches in text order, including suppressed ones. `labels` holds the
    sorted distinct labels of the unsuppressed matches, and `score` is their highest confidence,
    or 0 if there are no labels.

    Texts are never truncated, and null or empty texts have zero words. Ties between matches go to
    the earlier rule. Duplicate rows and null ids are scanned normally. Empty input produces no
    rows. Other columns are ignored.
    """
    unsuppressed_sql = (
        "filter(detections, found -> NOT found.suppressed AND found.label IS NOT NULL)"
    )
    schema = f"n_words long, detections array<{_DETECTION_SCHEMA}>"
    return map_texts(select_keyed_texts(docs), scan_text, schema).withColumns(
        {
            "labels": F.expr(f"sort_array(array_distinct({unsuppressed_sql}.label))"),
            "score": F.expr(f"coalesce(array_max({unsuppressed_sql}.confidence), 0D)"),
        }
    )


def scan_text(text: str) -> tuple[int, list[Detection]]:
    """Return the word count and license detections for a text.

    A single pass finds all rule keywords, and each regex is evaluated only where its keyword
    occurs. A match is suppressed if it is contained in another of equal or higher priority.
    """
    words = text.encode().translate(_NORMALISATION_TABLE).split()
    normalised = (b" %b " % b" ".join(words)).decode()
    matches = [
        (*regex_match.span(), rule)
        for keyword_end, candidate_rules in _build_prefilter().iter(normalised)
        for rule in candidate_rules
        if (
            regex_match := rule.pattern.match(
                normalised, keyword_end + 1 - len(rule.keyword)
            )
        )
    ]
    # Sort so that each match comes after every match that could suppress it.
    matches.sort(
        key=lambda match: (match[0], -match[1], -match[2].priority, match[2].order)
    )

    detections = []
    max_ends = {}
    first_word = 0
    prev_start = 1
    for start, end, rule in matches:
        first_word = first_word + normalised.count(" ", prev_start, start)
        prev_start = start
        suppressed = any(
            end <= max_end and rule.priority <= priority
            for priority, max_end in max_ends.items()
        )
        max_ends[rule.priority] = max(end, max_ends.get(rule.priority, 0))
        span = first_word, first_word + normalised.count(" ", start, end) + 1
        detections.append(
            Detection(rule.label, *span, rule.priority, rule.is_base, suppressed)
        )
    return len(words), detections


@cache
def rules() -> tuple[Rule, ...]:
    """Return all compiled rules in order, starting with the base phrases."""
    specs = [(BASE_PRIORITY, label, phrase) for phrase, label in BASE_PHRASES.items()]
    for priority, lines in SIGNATURES:
        specs += [
            (priority, *line.split(" ", 1)) for line in lines.strip().splitlines()
        ]
    return tuple(_compile_rule(order, *spec) for order, spec in enumerate(specs))


def _compile_rule(order: int, priority: float, label: str, expression: str) -> Rule:
    for shorthand, expansion in _SHORTHANDS.items():
        expression = expression.replace(shorthand, expansion)
    # The keyword is the literal prefix, excluding its last character if a quantifier makes it optional.
    keyword = re.match(r"[\w ]+(?![?*{])", expression)[0]
    pattern = re.compile(f"(?:{expression})(?= )")
    label = None if label == "-" else label
    return Rule(label, priority, order, keyword, pattern, order < len(BASE_PHRASES))


@cache
def _build_prefilter() -> Automaton:
    rules_by_keyword = defaultdict(list)
    for rule in rules():
        rules_by_keyword[rule.keyword].append(rule)
    automaton = Automaton()
    for keyword, keyword_rules in rules_by_keyword.items():
        automaton.add_word(f" {keyword}", keyword_rules)
    automaton.make_automaton()
    return automaton
