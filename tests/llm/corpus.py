"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from itertools import combinations

import xxhash

from cellfade.operators.batches import create_local_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names of the operators' internal columns, plus one name that needs quoting.
CLASHING_COLUMNS = (
    "id",
    "block",
    "key",
    "value",
    "row",
    "hash",
    "salt",
    "_key",
    "_salt",
    "_result",
    "_found",
    "_rule",
    "a.b",
)

_SYLLABLES = "ka lo mi ré su tan vö xi zu pe na dor".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text from synthetic words, ranging from short to very long."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([2, 3, 3, 4, 9])))
        for _ in range(n_words)
    )


def edge_case_texts() -> list[str | None]:
    """Return edge cases: null, empty, blank, one character, one huge token, very long text and unusual whitespace."""
    mixed_whitespace = "A\tb\x0bc\x0cd\re\nf g h\x1fi\x00j 🔋 İ ß"
    return [
        None,
        "",
        " \n\t",
        "x",
        "y" * 300_000,
        generate_text(99, 60_000),
        mixed_whitespace,
        "... !!! 123",
    ]


def table(spark, rows, schema: str = DOCS_SCHEMA):
    return create_local_df(spark, rows, schema)


def with_clashing_columns(df, *extra_columns: str):
    """Add ``CLASHING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def keeps_clashing_columns(df) -> bool:
    return {
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CLASHING_COLUMNS)).collect()
    } == {CLASHING_COLUMNS}


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def contamination(
    text: str | None, items, window: int = 10
) -> tuple[int, list[int], list[str]]:
    """Return the word count, the positions of contaminated words and the ids of the matching benchmark items."""

    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for ngram in (
            item_words[i : i + window]
            for i in range(max(len(item_words) - window, 0) + 1)
            if item_words
        ):
            for pos in word_positions.get(ngram[0], ()):
                if words[pos : pos + len(ngram)] == ngram:
                    hit_positions.update(range(pos, pos + len(ngram)))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids if item_id is not None),
    )


def deduplicate_words(rows, window: int = 13) -> list[list[str]]:
    """For each (id, text) row, return the words not covered by an n-gram that appears in an earlier document."""
    docs = [
        (float("inf") if doc_id is None else doc_id, split(text))
        for doc_id, text in rows
    ]
    first_doc_ids, deduplicated = {}, []
    for doc_id, words in sorted(docs):
        for i in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, words in docs:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if first_doc_ids[tuple(words[i : i + window])] < doc_id
        ]
        removed_positions = {
            pos for i in duplicate_starts for pos in range(i, i + window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduplicated


def simhash(text: str | None) -> int:
    words = split(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def close_pairs(fingerprints: dict, max_distance: int = 3) -> list[tuple]:
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, hash_a), (b, hash_b) in pairs
        if ((hash_a ^ hash_b) % 2**64).bit_count() <= max_distance
    ]
