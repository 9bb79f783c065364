"""Small corpora. Every text here, the junk and the odd ones too, is made up for the tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tabgrove.llm.tokenizing import tokenizer_file
from tabgrove.operators.relational import small_table

WORDWISE = "word_bpe_49k.json"
BYTEWISE = "byte_bpe_50k.json"

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "an",
    "sé",
    "ul",
    "ro",
    "wen",
    "di",
    "ß",
    "ot",
    "pa",
    "gun",
    "el",
    "is",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\n two  words\r\n",
    "no break here \U0001f600 \0 İ K",
    "x" * 70_000,
]

# Names that the operators use for columns of their own.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "score",
    "size",
    "copies",
    "fingerprint",
    "variant",
    "spans",
    "key",
    "item",
    "group",
    "a.b",
]


def generate_text(seed: int, words: int) -> str:
    """Words of one to three syllables, with a line break now and then."""
    draw = random.Random(seed)
    chosen = (
        "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)
    )
    return "".join(word + draw.choices(" \n", [20, 1])[0] for word in chosen).rstrip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def encode_texts(
    texts: Sequence[str | None], end_id: int, name: str = WORDWISE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def replace_words(text: str, places: Sequence[int], seed: int) -> str:
    """The text with new words at some places."""
    return " ".join(
        f"new{seed}x{at}" if at in places else word
        for at, word in enumerate(words_of(text))
    )


def documents(session: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Rows of id, text and optionally language and source, in three partitions and with all the clashing columns."""
    filled = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    table = small_table(
        session, filled, "doc_id long, text string, lang string, source string"
    )
    return table.repartition(3).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
