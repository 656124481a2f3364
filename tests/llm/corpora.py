"""Builders for small test corpora. All words, languages, credentials and addresses are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES

# Syllables used to generate words in each synthetic language.
LANGUAGES = {
    "aa": "ka ko ru mi ta ne su ho ya wa".split(),
    "bb": "sch ber ein ung lich ge über zt pf äu".split(),
    "cc": "eau que ion ça lé ois ment dix eux vi".split(),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "12345 !!! ...",
    "x",
    "Ünïcödé İstanbul ΣΟΦΟΣ é J̌ 😀😀 日本語 ǅ ẞ",
    "nul\x00byte and\xa0no break\x1cspace\x85",
    "<|endoftext|>it's<|startoftext|> <|ENDOFTEXT|> we'll 'S",
    "q" * 30_000,
)
# Internal and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "score label key word bits wanted found locator length row_id shingles text_hash may_link "
    "assign hex matches owner host path rule verdict held_out n_tokens start count _metadata"
).split()

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def generate_prose(rng: Random, num_words: int, lang: str = "aa") -> str:
    """Generate synthetic text with 12 words per line."""
    words = [
        "".join(rng.choices(LANGUAGES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def replace_words(
    rng: Random, text: str, num_changes: int, replacements: Sequence[str] = ()
) -> str:
    """Replace `num_changes` random words, drawing from `replacements` or else using unique words."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = (
            rng.choice(replacements) if replacements else f"w{rng.getrandbits(40):x}"
        )
    return " ".join(words)


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs and append edge-case texts, two duplicate rows, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        rows[0],
        (1, "the same id again"),
        (None, rows[1][1]),
        (None, "no id"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra clashing columns. Omitted trailing fields are null."""
    return with_clashing_columns(spark.createDataFrame(_table(DOCUMENTS.columns, rows)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append a file to each given table, create missing tables empty, and return the directory."""
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES):
        path = Path(table.path(str(data_dir)))
        if table.name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            file = path / f"{len(list(path.iterdir()))}.parquet"
            pq.write_table(_table(table.columns, tables.get(table.name, ())), file)
    return str(data_dir)


def _table(columns: dict[str, str], rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
