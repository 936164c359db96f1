"""Preparation of a document corpus for training: language, near duplicates, secrets, packing.

Each stage takes (spark, docs, folder of the landed tables) and returns what goes on; its output is
written as Parquet and read again as the next one's input. Documents keep their columns until the last
stage, which returns the place of every piece of every document in the training sequences. Other columns
of the documents stay as they are, whatever their names. Empty tables pass through as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import language_id, near_duplicates, packing, secret_scan
from carelake.llm.queries import documents, tokenizer_file
from carelake.llm.storage import write_table


# Columns that the operators add; documents' own columns of these names step aside meanwhile.
ADDED = ["lang_pred", "score", "ambiguous", "class_id", "kept", "secrets"]
# Most texts that a Python function gets at once. Each batch is held by Spark and by the Python worker.
TEXTS_AT_ONCE = 1_000


def _in_small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to TEXTS_AT_ONCE; a smaller one stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_AT_ONCE:
        spark.conf.set(name, TEXTS_AT_ONCE)


def _aside(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in ADDED})


def _as_documents(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` from what an operator made of `_aside(docs)`."""
    return found.select(*[F.col(f"_own_{c}" if c in ADDED else c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those about as near to two languages; name missing languages.

    Where no document names its language, there is none to learn, and every document with a letter is kept.
    """
    _in_small_batches(spark)
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language_id.identify(_aside(docs), model)
    kept = named.where((F.col("lang_pred") != language_id.UNDETERMINED) & ~F.col("ambiguous"))
    return _as_documents(kept.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates; null and wordless texts are kept."""
    _in_small_batches(spark)
    return _as_documents(near_duplicates.group_near_duplicates(_aside(docs)).where("kept"), docs)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a mask, except examples that many sources copy; no document is dropped."""
    found = secret_scan.scan_secrets(_aside(docs), "source", "source")
    live = F.filter("secrets", lambda s: ~s["example"])
    masked = found.withColumn("text", secret_scan.mask_secrets(F.col("text"), live))
    return _as_documents(masked.withColumn("n_chars", F.length("text").cast("long")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in sequences of 1,024 tokens."""
    _in_small_batches(spark)
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), memo_entries=100_000)
    return packing.pack_pieces(pieces.drop("ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under `root`."""
    docs = documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
