"""Corpus test data and DataFrame helpers. All prose, addresses and malformed texts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
# Names that the operators use for intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "key node size sketch score words at seed spans start rule host file row component"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "Two  WORDS",
    " it's 12,345.6% they'll  \n\n pay\u00a0 more\u2003 or\u3000\nless \u0085 now ",
    "ÉCOLE école İstanbul straße 日本語のテキスト。 🙂👩\u200d👩\u200d👧 e\u0301",
    "a\x00b\x0b\x0c\x1c\x1f c\x7f d\ufeff \u0558 x",
    "end<|endoftext|> start  <|endoftext|><|endoftext|>\n<|endof text|>",
    "a" * 301 + " " + "ab" * 150 + " " * 70 + "=" * 129,
]


def words(rng: Random, count: int) -> list[str]:
    """Generate random synthetic words. The short ones repeat frequently."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic, punctuated text of ``num_words`` synthetic words."""
    rng = Random(str(seed))
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        word + sep for word, sep in zip(words(rng, num_words), separators)
    ).strip()


def split_ascii_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case and very long texts, with duplicate rows and null, duplicate and extreme ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, generate_text("long", 40_000))]
    rows += [(21, generate_text("repeated", 30))] * 3 + [
        (21, generate_text("same id", 30))
    ]
    rows += [(None, generate_text("no id", 30)), (None, None)]
    return rows + [
        (-(2**63), generate_text("least", 9)),
        (2**63 - 1, generate_text("most", 9)),
    ]


def create_df(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in _CONFLICTING_COLUMNS.split()}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
