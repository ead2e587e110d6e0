"""Small corpora. Every text and language here is made up for the tests."""

import random

from logwharf.frames import create_local_df

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "pe", "ko", "hi", "wa", "la"],
    "bb": ["schr", "ung", "ätz", "pf", "ich", "ber", "keit", "zw", "öst", "ach"],
    "cc": ["при", "вет", "ост", "ны", "жу", "ко", "ща", "дл", "ем", "ра"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "é中😀\u00a0\u2028\x00\x1c\x85",
    "a'b 'll  \n b ",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_result _RESULT_ node parent component bucket block high low shard part count size draw weight words digest "
    "version member start end seen text_hash address copies table name a.b"
).split()


def generate_text(seed, num_words, language="aa"):
    """Generate ``num_words`` random words in sentences of 4 to 12 words."""
    rng = random.Random(seed)
    words = []
    remaining_in_sentence = 0
    for position in range(num_words):
        remaining_in_sentence = (remaining_in_sentence or rng.randint(4, 12)) - 1
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        words.append(
            word + "." * (remaining_in_sentence == 0 or position == num_words - 1)
        )
    return " ".join(words)


def apply_random_edits(text, num_edits, seed=0):
    """Apply ``num_edits`` random word substitutions, insertions and deletions to a text."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_removed] = [f"edit{seed}x{i}"] * num_added
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` tuples or plain texts, which use their index as ``doc_id``."""
    rows = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *output_columns):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in [*CONFLICTING_COLUMN_NAMES, *output_columns]
        ),
    )


def collect_and_check_passthrough(df):
    """Collect the rows, asserting that the ``with_conflicting_columns`` columns passed through unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
