"""Small test corpora and reference implementations of shared steps. All texts are synthetic."""

import random
from itertools import product

from payloom.runtime.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

WORDS = [
    "".join(syllables)
    for syllables in product(["ba", "ke", "li", "mo", "nu", "ré", "sa", "tü"], repeat=4)
]

# Null, empty and blank texts, duplicate rows, a null ID, and text outside the Basic Multilingual Plane.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \n\t"),
    (904, "😀 x"),
    (904, "😀 x"),
    (None, "No id at all"),
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words)) + "."


def documents(spark, rows):
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns that may collide with an operator's own columns, plus one whose name needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b c")))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def uses_python_worker(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
