"""Small synthetic corpora and pure-Python reference implementations for the tests."""

import random
import re
import string
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pyarrow as pa

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "sa", "te", "ri", "vo"],
    "bb": ["sch", "ung", "ber", "ach", "öt", "zwi", "pf", "eit"],
    "cc": ["мо", "ра", "ни", "ст", "ва", "ле", "ду", "жи"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 !!! 56",
    "  two  spaces\tand a tab ",
    "no break em\u0085next",
    "a▁b ▁",
    "<s> </s> <unk> <0x41>",
    "nul\x00byte � 🙂👩‍👩‍👧 𝔘",
    "ÉCOLE école İstanbul ß ǅ é",
    "漢字とかなの文です",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    component component_id count coverage decoded doc document draw ids in_target is_toxic
    keep_id kept firsts n_ways passes
    key language lines n_tokens node payload place refers_to salt score shard slot task text_key a.b
""".split()

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words=60, language="aa"):
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_random_words(text, seed, n_edits):
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, records, schema, n_partitions=3):
    """Create a multi-partition DataFrame that can be read without a Python worker."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*records)) or [()] * len(names)
    arrow_table = pa.table([pa.array(column) for column in columns], names)
    return (
        spark.createDataFrame(arrow_table, schema)
        .repartition(n_partitions)
        .checkpoint()
    )


def make_docs_df(spark, texts):
    """Create a DataFrame from `(doc_id, text)` pairs, or from texts with their index as the ID."""
    records = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return table(spark, records, "doc_id long, text string")


def run_in_parallel(func, inputs):
    """Map `func` over `inputs` in threads, since runs on small tables mostly wait on short jobs."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(func, inputs))


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))


def shingles(tokens, width):
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(sets, percent):
    """Map each key to its cluster's smallest, linking sets with Jaccard similarity >= `percent`."""
    edges = (
        (key_a, key_b)
        for (key_a, a), (key_b, b) in combinations(sets.items(), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    )
    return brute_force_components(sets, edges)
