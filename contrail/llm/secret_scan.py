"""Secrets in texts: patterns that stand alone, and credentials in several parts.

Some parts of a credential look harmless alone: a long random string, a login
name, a server address.  They are reported only where the parts that complete
them lie close by.  Parts become intervals, and intervals within reach of each
other in the same document are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.work_tables import written


@dataclass(frozen=True)
class Part:
    """A kind of span: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    # Groups of roles; one of each must be within reach.  None: reported always.
    needs: tuple[frozenset[str], ...] = ()


SERVER = r"(?i)\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3|ftp)://"

PARTS = (
    Part(
        "assign",
        "secret",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Part("access", "identifier", r"AKIA[A-Z0-9]{14,}"),
    Part("hex", "digest", r"[0-9a-f]{16,}"),
    Part(
        "key",
        "candidate",
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
        needs=(frozenset({"identifier"}),),
    ),
    Part(
        "login",
        "login",
        r"""(?i)(?<![A-Za-z0-9])(user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""",
        group=2,
        least=3,
        needs=(frozenset({"secret"}),),
    ),
    Part(
        "endpoint",
        "endpoint",
        SERVER + r"""[^\s"'<>]+""",
        needs=(frozenset({"secret", "candidate"}), frozenset({"identifier", "login"})),
    ),
    # An address that holds its login and password is complete by itself.
    Part("address", "address", SERVER + r"""[^\s"'<>/:@]*:[^\s"'<>/@]+@[^\s"'<>]+"""),
)
# Characters between parts of one credential, at most.
REACH = 200


def _matches(text: Column, part: Part) -> Column:
    """Lengths of the gap before each match, of the match and of its checked group, in order."""
    pattern = F.lit(part.pattern)
    gaps = F.transform(F.split(text, part.pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    checked = F.transform(F.regexp_extract_all(text, pattern, F.lit(part.group)), F.length) if part.group else found
    zipped = F.arrays_zip(gaps.alias("gap"), found.alias("size"), checked.alias("checked"))
    return F.when(text.rlike(part.pattern), zipped)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, rank, kind, stop).

    Positions count characters, ``stop`` is exclusive.  Spans are sorted by
    start, then by ``rank``, the place of their kind in PARTS.  Kinds are
    searched one by one, so spans of different kinds may overlap.

    A null text counts as empty and has no spans.  Every row is scanned on its
    own, whatever its id.  An empty table gives no rows; other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = F.array(
        *(
            F.struct(F.lit(rank).alias("rank"), _matches(text, part).alias("matches"))
            for rank, part in enumerate(PARTS)
        )
    )
    scanned = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.filter(kinds, lambda k: k["matches"].isNotNull()).alias("kinds"),
        ),
        "secret-matches",
    )

    # A match starts after all gaps up to it and all matches before it.
    upto = Window.partitionBy("row", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*(F.lit(p.least) for p in PARTS)), F.col("rank") + 1)
    parts = written(
        scanned.select("row", F.explode("kinds").alias("found"))
        .select("row", "found.rank", F.posexplode("found.matches").alias("place", "match"))
        .filter("match.size is not null")
        .select("row", "rank", "place", "match.*")
        .withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(upto))
        .filter(F.col("checked") >= least)
        .select("row", "rank", (F.col("stop") - F.col("size")).alias("start"), "stop"),
        "secret-parts",
    )

    reported = parts.filter(F.col("rank").isin([r for r, p in enumerate(PARTS) if not p.needs]))
    # A candidate completes other parts only once it is linked itself.
    completing = parts.filter(~F.col("rank").isin(_ranks({"candidate"})))
    for rank, part in enumerate(PARTS):
        if part.needs:
            linked = parts.filter(F.col("rank") == rank)
            for roles in part.needs:
                linked = _within_reach(linked, completing.filter(F.col("rank").isin(_ranks(roles))))
            reported = reported.unionByName(linked)
            if part.role == "candidate":
                completing = completing.unionByName(linked)

    kind = F.element_at(F.array(*(F.lit(p.kind) for p in PARTS)), F.col("rank") + 1)
    spans = reported.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", kind.alias("kind"), "stop"))).alias("spans")
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.select("row", "id").join(spans, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans")
    )


def _ranks(roles: set[str] | frozenset[str]) -> list[int]:
    return [rank for rank, part in enumerate(PARTS) if part.role in roles]


def _within_reach(parts: DataFrame, others: DataFrame) -> DataFrame:
    """The parts that have one of the others at most REACH characters away.

    Both are put in scopes of REACH characters, a part also in those beside its
    own, so only neighbours meet.
    """
    scopes = others.select(
        F.col("row").alias("other_row"),
        F.col("start").alias("other_start"),
        F.col("stop").alias("other_stop"),
        F.explode(
            F.sequence(F.floor(F.col("start") / REACH) - 1, F.floor(F.col("stop") / REACH) + 1)
        ).alias("other_scope"),
    )
    near = (F.col("other_start") <= F.col("stop") + REACH) & (F.col("start") <= F.col("other_stop") + REACH)
    scoped = parts.select(
        "*", F.explode(F.sequence(F.floor(F.col("start") / REACH), F.floor(F.col("stop") / REACH))).alias("scope")
    )
    same = (F.col("row") == F.col("other_row")) & (F.col("scope") == F.col("other_scope"))
    return scoped.join(scopes, same & near, "left_semi").drop("scope").distinct()
