"""Secret scanning of a version history with a ledger of scanned contents.

A history keeps the same content under many paths and versions.  Each version
is addressed by the SHA-256 of its text; only contents that the ledger has not
yet seen under a rule's current version are scanned, once each, and findings
are joined back to every path that holds the content.

All work is DataFrame expressions.  A content held by a large share of all
versions costs one scan: copies meet in a map-side aggregate first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.spans import find_spans, span_list
from slackline.llm.text import documents, keyed_text
from slackline.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A pattern, the test a match must pass, and a version to raise when either changes."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0
    needs: tuple[str, ...] = ()

    def spans(self, text: Column) -> Column:
        """Matches long enough; ``needs`` lists strings of which every match contains one."""
        hint = reduce(or_, [text.contains(s) for s in self.needs]) if self.needs else None
        found = find_spans(text, self.pattern, self.group, needs=hint)
        kept = F.filter(found, lambda x: F.char_length(x["part"]) >= self.least) if self.least else found
        return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))


#: Matches are found first and tested for length after, so a failed match hides what lies inside it.
RULES = (
    Rule(
        "assign",
        1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        needs=(":", "="),
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", needs=("AKIA",)),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", needs=("PRIVATE KEY",)),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++", needs=("eyJ",)),
)
BASE_RULES = ("assign", "access", "hex")
SPANS = "array<struct<start:bigint,end:bigint>>"


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger at ``path``, or None if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def scan_new_contents(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan contents the ledger lacks and append them to it; return the whole ledger.

    ``versions`` has ``blob_id`` and ``text``.  A ledger row is one content under
    one set of rule versions: ``blob_id``, ``scanned`` (rule name to version) and
    ``findings`` (rule name to spans).  A content scanned under older versions
    is scanned again with the changed rules only.
    """
    spark = versions.sparkSession
    ledger = read_ledger(spark, ledger_path)
    known = F.create_map().cast("map<string,int>")
    if ledger is not None:
        seen = (
            ledger.select("blob_id", F.explode("scanned").alias("rule", "version"))
            .groupBy("blob_id")
            .agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("seen"))
        )
        versions = versions.join(seen, "blob_id", "left")
        current = F.array(*[F.lit(f"{r.name}@{r.version}") for r in rules])
        versions = versions.where(F.col("seen").isNull() | (F.size(F.array_except(current, "seen")) > 0))
    else:
        versions = versions.withColumn("seen", F.lit(None).cast("array<string>"))
    contents = versions.groupBy("blob_id").agg(F.first("text").alias("text"), F.first("seen").alias("seen"))

    def due(rule: Rule) -> Column:
        return ~F.coalesce(F.array_contains("seen", f"{rule.name}@{rule.version}"), F.lit(False))

    def gather(value: Callable[[Rule], Column], kind: str) -> Column:
        pairs = [F.when(due(r), F.create_map(F.lit(r.name), value(r))).otherwise(F.create_map().cast(kind)) for r in rules]
        return F.map_concat(*pairs) if pairs else known.cast(kind)

    contents.select(
        "blob_id",
        gather(lambda r: F.lit(r.version), "map<string,int>").alias("scanned"),
        gather(lambda r: r.spans(F.col("text")), f"map<string,{SPANS}>").alias("findings"),
    ).write.mode("append").parquet(ledger_path)
    return spark.read.parquet(ledger_path)


def current_findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per content with findings: an array of spans for each rule's current version."""
    hit = F.lit(False)
    for r in rules:
        hit = hit | (F.coalesce(F.size(F.col("findings")[r.name]), F.lit(0)) > 0)
    own = [
        F.first(
            F.when(F.col("scanned")[r.name] == r.version, F.col("findings")[r.name]), ignorenulls=True
        ).alias(r.name)
        for r in rules
    ]
    return ledger.where(hit).groupBy("blob_id").agg(*own)


def scan_history(
    versions: DataFrame, ledger_path: str, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Findings of every version: its key as ``doc_id`` and one array of spans per rule.

    Null texts count as empty and find nothing; repeated rows and null keys are
    kept as they are; other columns are ignored.
    """
    addressed = keyed_text(versions, key, text).withColumn("blob_id", F.unhex(F.sha2("text", 256)))
    ledger = scan_new_contents(addressed.select("blob_id", "text"), ledger_path, rules)
    joined = addressed.drop("text").join(current_findings(ledger, rules), "blob_id", "left")
    return joined.select(
        "doc_id", *[F.coalesce(F.col(r.name), F.array().cast(SPANS)).alias(r.name) for r in rules]
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base rules, and all spans."""
    found = scan_history(documents(spark, data_dir), scratch_path(spark, "secret-ledger"))
    base = span_list({name: F.col(name) for name in BASE_RULES})
    return found.select(
        "doc_id",
        *[F.size(name).cast("long").alias(f"n_{name}") for name in BASE_RULES],
        F.sha2(base, 256).alias("base_sha256"),
        span_list({r.name: F.col(r.name) for r in RULES}).alias("spans"),
    )
