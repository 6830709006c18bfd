"""Small test corpora. All text here is synthetic."""

import random

from hypothesis import strategies as st

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "start end length piece rank count score kept row spans anchor content group component label "
    "token_ids words votes severity n_words refers_to payload chosen _salt _place"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "a",
    "It's 12,345.6 o'clock!\r\n\r\n  we'LL   see <|endoftext|> <|startoftext|>",
    "Ünïcödé naïve e\u0301 ΟΔΟΣ İ ß",
    "à\u00a0b \u2003 c\u3000\u3000d\x85 \u2028x <\u0338 ",
    "日本語のテキスト。😀👩\u200d👩\u200d👧 \x00\x1c\x1f \ufeff\ufffd",
]

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ast'lL1.éèßİ語\u0301\x1c \n\t\xa0\u2028\u202f\u3000", max_size=40
)

_SYLLABLES = "ka lo mi ren tu sha vel on is dra pe gor".split()
_COMMON_WORDS = "the of and to a in is that".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences and lines of pseudowords mixed with English stop words."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else pseudoword
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0])
    return "".join(parts).strip()


def generate_junk_text(seed: int, n_words: int) -> str:
    """Generate one of four kinds of low-quality text, selected by the seed."""
    words = generate_prose(seed, n_words).split()
    return [
        " ".join(word + "#*$%&"[len(word) % 5] * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if word not in _COMMON_WORDS),
        " ".join(word for word in words[:8] for _ in range(n_words // 8)),
    ][seed % 4]


def generate_toxic_text(seed: int, n_words: int, n_insults: int) -> str:
    """Generate prose containing placeholder insults with the stem "grawl"."""
    rng = random.Random(seed)
    words = generate_prose(seed, n_words).split(" ")
    for _ in range(n_insults):
        words.insert(rng.randrange(len(words)), f"Grawl{rng.choice(_SYLLABLES)}!")
    return " ".join(words)


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def make_dirty_docs(spark, texts):
    """Create a documents DataFrame with an added null id, duplicate ids and conflicting columns."""
    rows = list(enumerate(texts))
    rows += [(None, "a row without an id"), rows[-1], (len(texts) - 2, None)]
    extra_columns = [
        f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "with.dot")
    ]
    return spark.createDataFrame(rows, DOCS_SCHEMA).selectExpr("*", *extra_columns)


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
