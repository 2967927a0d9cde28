"""Detect and redact credentials in every version of every file, scanning each distinct text only once.

Each text is a *blob*, addressed by its SHA-256. A ledger records which rule versions have been run
on each blob, along with their findings. A scan processes only the (blob, rule version) pairs missing
from the ledger, then joins the findings back to all paths and versions. Copied, renamed and unchanged
files are not rescanned, and changing a rule reruns only that rule. Uses only native Spark expressions.
"""

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    encode,
    explode,
    expr,
    first,
    flatten,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from chargesift.llm.corpus import (
    apply_with_isolated_columns,
    text_digest,
    text_or_empty,
)
from chargesift.scratch import materialize, materialize_and_count, release
from chargesift.sources import files

PLACEHOLDER = "[REDACTED]"
# Broadcast the keys (eight bytes each) of up to this many pending blobs to avoid shuffling scanned texts.
MAX_BROADCAST_BLOBS = 2_000_000

_FINDINGS_SCHEMA = "array<struct<start: int, kind: string, end: int, secret_start: int, rule_version: bigint>>"
_LEDGER_SCHEMA = (
    f"blob_id binary, rule_versions array<bigint>, findings {_FINDINGS_SCHEMA}"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping, non-empty matches are reported as findings of one ``kind``.

    ``group`` is the capture group holding the secret and must end where the match ends. Secrets shorter than
    ``min_length`` are dropped. ``keyword`` is a prefilter: every match must contain it, and texts without it
    are skipped.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        "",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used credentials.
STANDARD_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{16,}+-----END [A-Z ]+-----",
        "-----",
    ),
    SecretRule("session_access", r"\bASIA[A-Z0-9]{16}\b", "ASIA"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{40,}", "_"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}", "_live_"),
    SecretRule("google", r"\bAIza[\w-]{35}", "AIza"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    SecretRule("bearer", r"\bBearer ([\w.~+/=-]{20,})", "Bearer ", 1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@\[]++)(?=@)", "://", 1, 4),
)


class ScanLedger:
    """An append-only Parquet table of scan results. Stores match offsets, never the secrets themselves.

    Rows are self-contained and duplicates are harmless, so an interrupted scan is safe to rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        files.create_dir(spark, path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def update(
        self, docs: DataFrame, rules: Sequence[SecretRule] = STANDARD_RULES
    ) -> int:
        """Scan each ``text`` in ``docs`` with the rules not yet run on it. Return the number of blobs scanned."""
        blobs = docs.select(
            text_digest().alias("blob_id"), text_or_empty().alias("text")
        )
        scan_history = (
            self.read()
            .groupBy("blob_id")
            .agg(flatten(collect_list("rule_versions")).alias("done"))
        )
        missing_versions = array_except(
            _rule_versions(rules), coalesce("done", array())
        ).alias("rule_versions")
        observation = Observation()
        is_duplicate = expr("count > 1 OR done IS NOT NULL")
        pending, num_pending = materialize_and_count(
            blobs.groupBy("blob_id")
            .count()
            .join(scan_history, "blob_id", "left")
            .observe(observation, count_if(is_duplicate).alias("repeats"))
            .select("blob_id", missing_versions)
            .filter("size(rule_versions) > 0")
        )
        if num_pending:
            # Skip the text shuffle when every row is a distinct new blob, e.g. after deduplication.
            all_blobs = blobs.withColumn("rule_versions", _rule_versions(rules))
            to_scan = (
                self._one_copy_each(blobs, pending, num_pending)
                if observation.get["repeats"]
                else all_blobs
            )
            scan_results = materialize(_scan_blobs(to_scan, rules))
            scan_results.write.mode("append").parquet(self.path)
            release(scan_results)
        release(pending)
        return num_pending

    def findings(self, rules: Sequence[SecretRule] = STANDARD_RULES) -> DataFrame:
        """Return the ``findings`` of ``rules`` for each ``blob_id`` that has any, sorted by start, then rule order."""
        rule_position = array_position(
            _rule_versions(rules), col("finding.rule_version")
        )
        sorted_findings = sort_array(
            collect_set(struct("finding.start", "place", "finding"))
        )
        return (
            self.read()
            .select("blob_id", explode("findings").alias("finding"))
            .withColumn("place", rule_position)
            .filter("place > 0")
            .groupBy("blob_id")
            .agg(sorted_findings["finding"].alias("findings"))
        )

    def _one_copy_each(
        self, blobs: DataFrame, pending: DataFrame, num_pending: int
    ) -> DataFrame:
        if num_pending <= MAX_BROADCAST_BLOBS and self.read().inputFiles():
            pending_keys = broadcast(pending.select(xxhash64("blob_id").alias("key")))
            blobs = blobs.join(
                pending_keys, xxhash64("blob_id") == col("key"), "left_semi"
            )
        return (
            blobs.groupBy("blob_id")
            .agg(first("text").alias("text"))
            .join(pending, "blob_id")
        )


def scan_secrets(
    docs: DataFrame, ledger: ScanLedger, rules: Sequence[SecretRule] = STANDARD_RULES
) -> DataFrame:
    """Update the ledger, then add ``blob_id`` and ``findings`` to every row of ``docs``.

    Only ``text`` is read; other columns such as paths, revisions or ids pass through. Each finding has a
    ``kind``, the ``start`` and exclusive ``end`` of the match, and ``secret_start``, with offsets in code
    points. A null text is treated as the empty blob. Texts without secrets get an empty array.
    """
    ledger.update(docs, rules)
    findings = materialize(ledger.findings(rules))

    def join_findings(df: DataFrame) -> DataFrame:
        joined = df.withColumn("blob_id", text_digest()).join(
            findings, "blob_id", "left"
        )
        return joined.select(
            *df.columns, "blob_id", coalesce("findings", array()).alias("findings")
        )

    return apply_with_isolated_columns(docs, ["text"], join_findings)


def redact(
    docs: DataFrame, ledger: ScanLedger, rules: Sequence[SecretRule] = STANDARD_RULES
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with :data:`PLACEHOLDER`, keeping all rows and columns.

    In an assignment, only the value is redacted. Texts without secrets, including nulls, are unchanged.
    """

    def redact_text_column(df: DataFrame) -> DataFrame:
        redacted = when(
            size("findings") > 0, _redact_text(col("text"), col("findings"))
        )
        return (
            scan_secrets(df, ledger, rules)
            .withColumn("text", redacted.otherwise(col("text")))
            .select(df.columns)
        )

    return apply_with_isolated_columns(docs, ["text"], redact_text_column)


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<bigint>")


def _extract_match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of each match, its preceding gap and its secret; null if the rule is skipped or has no match."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_match_lengths(part: Column) -> Column:
        return struct(
            lit(rule.version).cast("bigint").alias("rule_version"),
            lit(rule.kind).alias("kind"),
            *(length(part[name]).alias(name) for name in ("gap", "whole", "secret")),
            (length(part.secret) >= rule.min_length).alias("counts"),
        )

    should_extract = (
        array_contains("rule_versions", rule.version)
        & text.contains(rule.keyword)
        & text.rlike(rule.pattern)
    )
    return when(should_extract, transform(parts, to_match_lengths))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs into ledger rows. Spark doesn't expose match offsets, so use running sums of gap and match lengths."""
    running_window = (
        Window.partitionBy("blob_id", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = flatten(array_compact(array(*map(_extract_match_lengths, rules))))
    finding = expr(
        "struct(`end` - whole AS start, kind, `end`, `end` - secret AS secret_start, rule_version)"
    )
    return (
        blobs.select(
            "blob_id",
            "rule_versions",
            posexplode_outer(matches).alias("number", "match"),
        )
        .select("blob_id", "rule_versions", "number", "match.*")
        .withColumn(
            "end", F.sum(col("gap") + col("whole")).over(running_window).cast("int")
        )
        .groupBy("blob_id", "rule_versions")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
    )


def _redact_text(text: Column, findings: Column) -> Column:
    """Replace secrets with the placeholder, merging overlapping and adjacent spans.

    With starts and ends sorted independently, there is a gap to keep wherever an end precedes the next start.
    """
    gap_starts = array_prepend(sort_array(findings.end), 0)
    gap_ends = array_append(sort_array(findings.secret_start), length(text))
    gaps = F.filter(
        arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == size(findings)),
    )

    # Fixed-width UTF-32 can be sliced by byte offset, whereas each UTF-8 substring would rescan from the start.
    def join_gaps(utf32_text: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = substring(
                utf32_text, 4 * gap.start + 1, 4 * (gap.end - gap.start)
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return array_join(transform(gaps, extract_gap), PLACEHOLDER)

    return transform(array(encode(text, "UTF-32")), join_gaps)[0]
