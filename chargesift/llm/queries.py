"""Predefined queries that run the operators on a directory of Parquet tables and return compact results.

Every query takes ``(spark, data_dir)``. Large outputs, such as texts or token ids, are replaced by their
size and SHA-256 digest so that runs are easy to compare. Each ``*_SQL`` constant is the DuckDB equivalent
of the query that follows it, limited to the columns that SQL can express.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from chargesift.llm import (
    bpe,
    decontamination,
    grading,
    licenses,
    quality_rules,
    repeats,
    secret_scan,
    simhash,
    toxicity,
)
from chargesift.llm.corpus import read_table, text_or_empty, with_struct_fields
from chargesift.llm.license_rules import SIGNATURES, LicenseSignature
from chargesift.llm.ragged import Ragged, build_struct_array
from chargesift.scratch import create_scratch_dir

# License phrases by label. Every occurrence is counted, regardless of context.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def held_out() -> Column:
    """Flag the holdout set: the third of documents whose labels are excluded from training to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the 0.7 threshold."""
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .selectExpr("doc_id", "toxic AS label")
    )
    scored = toxicity.classify(read_table(spark, data_dir, "documents"), train_labels)
    return scored.select(
        "doc_id", held_out(), "score", "predicted", "n_windows", "n_toxic_windows"
    )


LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place - 1 AS place, CASE
        WHEN words[place:place + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN words[place:place + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN words[place:place + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM (SELECT doc_id, words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WHERE word IN ('under', 'apache', 'cc')
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the word positions of :data:`BASE_PHRASES` matches."""
    signatures = [
        *SIGNATURES,
        *(
            LicenseSignature.of_phrase(label, phrase)
            for label, phrase in BASE_PHRASES.items()
        ),
    ]
    base_detections = F.filter("detections", lambda detection: detection.pinned)
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), signatures
    ).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        array_join(licenses.extract_labels(base_detections), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word-shingle SimHash and the first document linked within Hamming distance 4."""
    grouped = simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return grouped.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def predict_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and the probability that its grade is at least 1.

    The labels map to three grades: 0 for poor text, 1 for good but toxic text, and 2 for good, non-toxic text.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    train_grades = labels.filter(~held_out()).selectExpr(
        "doc_id", "if(quality = 0, 0, quality + 1 - toxic) AS grade"
    )
    graded = grading.grade(docs, grading.fit(docs, train_grades), min_grade=1)
    return graded.select(
        "doc_id", held_out(), "expected_grade", "tail_probability", "selected"
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = bpe.Tokenizer(spark)
    digest_udf = tokenizer.function(
        _digest_tokens, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_struct_fields(docs, digest_udf(tokenizer.encode(text_or_empty()))).drop(
        "text"
    )


def _digest_tokens(vocabulary: bpe.Vocabulary, token_ids: pa.Array) -> pa.Array:
    ids = Ragged.of_lists(token_ids)
    return build_struct_array(
        n_tokens=ids.lengths,
        ids_sha256=[
            sha256(row).hexdigest()
            for row in Ragged(ids.values.astype("<u4"), ids.offsets).to_bytes()
        ],
        decoded_sha256=[
            sha256(text.encode()).hexdigest() for text in vocabulary.decode(ids)
        ],
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    return repeats.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark passage, returning one row per document and matched item."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark)


SECRET_COUNTS_SQL = """
SELECT doc_id,
       len([found FOR found IN regexp_extract_all(
           text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2)
           IF length(found) >= 8]) AS n_assign,
       len([found FOR found IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(found) >= 16]) AS n_access,
       len([found FOR found IN regexp_extract_all(text, '[0-9a-f]+') IF length(found) >= 32]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule findings.

    ``spans`` covers full matches, while ``value_spans`` covers only the part that redaction would replace.
    Each call starts with an empty ledger, so every distinct text is scanned.
    """

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding[start_field], finding.end
                ),
            ),
            ",",
        )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    ledger = secret_scan.ScanLedger(spark, create_scratch_dir(spark, "ledger"))
    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), ledger
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        format_spans(col("findings"), "secret_start").alias("value_spans"),
    )


TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(content) OVER (PARTITION BY doc_id, content) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and perplexity, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.assess_quality(docs, keep_text=False).drop("lang")
