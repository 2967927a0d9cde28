"""Turn raw documents into token ids for training: filter, de-duplicate, decontaminate, redact, tokenize.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns, whatever their names. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from chargesift.llm import bpe, decontamination, quality_rules, secret_scan, simhash
from chargesift.llm.corpus import read_table
from chargesift.scratch import materialize, release, releasing, create_scratch_dir
from chargesift.session import build_session
from chargesift.sources import files

# Config key for a secret scan ledger that persists across runs, so that later runs scan only new texts.
LEDGER_SETTING = "spark.chargesift.secretLedger"


def drop_poor_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop short, repetitive and improbable texts, including null and empty ones. Duplicate rows get the same result."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    ledger = secret_scan.ScanLedger(
        spark,
        spark.conf.get(LEDGER_SETTING, None) or create_scratch_dir(spark, "ledger"),
    )
    redacted_df = secret_scan.redact(docs, ledger)
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips``. A null text has no tokens."""
    return bpe.tokenize(docs).drop("text")


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        with releasing(spark) as retain:
            previous_docs, docs = docs, materialize(stage(spark, docs, data_dir))
            retain(docs)
        release(previous_docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output in ``work_dir`` and skip completed stages.

    A failed application loses at most one stage of work. Each attempt writes to its own directory, which is
    only read if it has a ``_SUCCESS`` marker. A ``work_dir`` is only valid for one version of one corpus.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        attempt_dirs = (
            f"{stage_dir}/{attempt}"
            for attempt in sorted(files.list_dir(spark, stage_dir))
        )
        checkpoint_dir = next(
            (
                path
                for path in attempt_dirs
                if "_SUCCESS" in files.list_dir(spark, path)
            ),
            None,
        )
        if not checkpoint_dir:
            checkpoint_dir = f"{stage_dir}/{uuid4().hex}"
            with releasing(spark):
                stage(spark, docs, data_dir).write.parquet(checkpoint_dir)
        docs = spark.read.parquet(checkpoint_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's result, from which a stopped run goes on",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    tokens_df = (
        run_with_checkpoints(spark, args.data, args.work)
        if args.work
        else run(spark, args.data)
    )
    tokens_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
