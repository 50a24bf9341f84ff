"""Small test corpora covering edge cases. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.records import from_records

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  leading and   trailing  ",
    "line one\n\nline two\r\n  indented\tand tabbed \n",
    "It's John's, isn't it? 'Tis they'll we've I'M",
    "ÉCOLE École école STRAßE İstanbul",
    "no break   em space  wide　space \u0085next",
    "漢字かなカナ 😀👩‍👩‍👧 é ﬁ ① ｆｕｌｌ",
    "nul\x00inside \x1c\x1f controls\x7f",
    "a <|endoftext|> b  <|endoftext|>c<s> </s> <unk> <0x41>",
    "▁marked ▁▁ words▁ �",
    "3.14159 1,000,000 2024-01-02 x86_64 a@b.example",
    "x" * 3000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate synthetic text from random syllables, in which shorter words repeat most often."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering edge-case and very long texts, null ids, and duplicate texts, rows and ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 70_000),
        *(generate_text(seed % 12, 40 + seed % 12 * 15) for seed in range(1, 20)),
    ]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (rows[-2][0], "same id, other text"),
        (2**40, generate_text(5, 9)),
        (None, "no id"),
        (None, None),
    ]


def corpus(
    spark: SparkSession, rows: list[tuple], conflicting_columns: str = ""
) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame, adding `odd.name` and `conflicting_columns` as string columns."""
    docs_df = from_records(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in ["odd.name", *conflicting_columns.split()]}
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns, or of all columns if none are given."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
