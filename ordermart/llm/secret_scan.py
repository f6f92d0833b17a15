"""Find secrets in every version of every file, scanning each distinct content once.

A ledger remembers which contents (by SHA-256) were scanned under which version
of the rules, and what was found.  A run scans only pairs of content and rules
that the ledger lacks, appends them, and joins the findings back to all rows
that hold the content.  A stopped run loses nothing that it had appended.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import map_texts

# To be raised whenever a rule below changes: all contents are then scanned again.
RULES_VERSION = 2

ASSIGN_NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
# From the first line to the matching last one; if that is missing, over the encryption headers and runs of
# key characters that follow, the last of which may be a short line.  Line breaks may
# be written out as a backslash and a letter, as in JSON.
PRIVATE_KEY = re.compile(
    r"""-----BEGIN\x20(?P<type>[A-Z\x20]*)PRIVATE\x20KEY-----
    (?:(?:(?!-----BEGIN\x20).)*?-----END\x20(?P=type)PRIVATE\x20KEY-----
      |(?:(?:\s|\\[rn]|["'>#*,])*+(?:(?:Proc-Type|DEK-Info):(?:(?!\\[rn])[^\n])*+|[A-Za-z0-9+/]{16,}+={0,2}))*+
       (?:(?<=[A-Za-z0-9+/]{16})[\x20\t"']*(?:\r?\n|(?:\\r)?\\n)[\x20\t"'>\#]*
        [A-Za-z0-9+/]{1,15}={0,2}(?=["',]*[\x20\t]*(?:\r?\n|\\[rn]|\Z)))?)""",
    re.DOTALL | re.VERBOSE,
)
# Kinds in the order in which spans that start together are listed.
KINDS = {
    "assign": ASSIGN,
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
    "private_key": PRIVATE_KEY,
    "web_token": re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
}
FINDINGS = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start and then kind."""
    lower = text.lower()
    found = []
    if any(name in lower for name in ASSIGN_NAMES):
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    for kind, pattern in list(KINDS.items())[1:]:
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    order = list(KINDS)
    return sorted(found, key=lambda f: (f[1], order.index(f[0])))


def _addressed(texts: DataFrame, text: str) -> DataFrame:
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return texts.withColumns({"_blob": F.unhex(F.sha2(content, 256)), "_content": content})


def _ledger(texts: DataFrame, folder: str) -> DataFrame:
    """Scanned contents under the current rules; two runs at once may have scanned one twice."""
    schema = f"blob binary, rules int, findings {FINDINGS}"
    try:
        ledger = texts.sparkSession.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = texts.sparkSession.createDataFrame([], schema)
    return ledger.where(F.col("rules") == RULES_VERSION).select(F.col("blob").alias("_blob"), "findings")


def update_ledger(texts: DataFrame, ledger: str, text: str = "text") -> None:
    """Scan every content of ``texts`` that the ledger lacks, and append what was found."""

    def start():
        return lambda batch: [[find_secrets(t) for t in batch]]

    contents = _addressed(texts, text).select("_blob", "_content")
    unseen = contents.join(_ledger(texts, ledger), "_blob", "left_anti").dropDuplicates(["_blob"])
    scanned = map_texts(unseen, start, f"findings {FINDINGS}", "_blob", "_content")
    scanned.select(F.col("_blob").alias("blob"), F.lit(RULES_VERSION).alias("rules"), "findings").write.mode(
        "append"
    ).parquet(ledger)


def scan_texts(texts: DataFrame, ledger: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``findings`` of every row, after bringing the ledger in ``ledger`` up to date.

    A null text counts as empty and has no findings.  Rows that repeat a
    content share its one scan; every row is returned.
    """
    update_ledger(texts, ledger, text)
    known = _ledger(texts, ledger).where(F.size("findings") > 0).dropDuplicates(["_blob"])
    rows = _addressed(texts, text).select(F.col(key).alias("_key"), "_blob").join(known, "_blob", "left")
    none = F.array().cast(FINDINGS)
    return rows.select(F.col("_key").alias(key), F.coalesce("findings", none).alias("findings"))


def _listed(findings) -> F.Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def findings_digest(scanned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts of the three basic kinds, a digest of their spans, and all spans as text."""
    basic = ["assign", "access", "hex"]
    return scanned.select(
        key,
        *(F.size(F.filter("findings", lambda f: f["kind"] == k)).cast("long").alias(f"n_{k}") for k in basic),
        F.sha2(_listed(F.filter("findings", lambda f: f["kind"].isin(basic))), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )


def redact(texts: DataFrame, ledger: str, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``texts`` with every secret replaced by ``mark``; all other rows and columns as they were.

    ``texts`` must not have columns ``_blob``, ``_content`` or ``_findings``.
    """
    update_ledger(texts, ledger, text)
    known = _ledger(texts, ledger).where(F.size("findings") > 0).dropDuplicates(["_blob"])
    known = known.withColumnRenamed("findings", "_findings")

    # What is left of the text after each finding, with the clean part before it.
    def cut(done, finding):
        content, at = F.col("_content"), F.greatest(finding["start"], done["at"])
        clean = F.substring(content, (done["at"] + 1).cast("int"), (at - done["at"]).cast("int"))
        hidden = F.when(finding["end"] > done["at"], F.lit(mark)).otherwise("")
        end = F.greatest(finding["end"], done["at"])
        return F.struct(F.concat(done["text"], clean, hidden).alias("text"), end.alias("at"))

    begin = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    rest = lambda done: F.concat(done["text"], F.expr("substring(_content, 1)").substr(done["at"].cast("int") + 1, F.length("_content")))
    clean = F.aggregate("_findings", begin, cut, rest)
    rows = _addressed(texts, text).join(known, "_blob", "left")
    return rows.withColumn(text, F.when(F.col("_findings").isNotNull(), clean).otherwise(F.col(text))).select(texts.columns)
