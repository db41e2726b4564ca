"""Find credentials in a corpus and tell copied examples from secrets that belong to someone.

Candidates are found by pattern in every text. The hash of each candidate's
value is then counted over the whole corpus: how many repositories and owners
hold it. A value that several owners share is an example that people copy from
documentation; one that a single owner holds, and that looks random, is
probably live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import corpus_table, stored

#: Kind, pattern, least length, and what to remove from a match to get its value. The
#: runs of fixed alphabets carry their least length in the pattern, which changes no match.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6,
     r"""^[^:=]*[:=]\x20*["']?"""),
    ("access", r"AKIA[A-Z0-9]{16,}", 20, ""),
    ("hex", r"[0-9a-f]{24,}", 24, ""),
)
SHARED_OWNERS = 3
LIVE_LENGTH = 12
BLOCK = 256  # matches gathered in one array before it joins the others

_SPAN = "struct<start:bigint,rank:int,stop:bigint,kind:string,value:string>"


def _spans(rank: int, kind: str, least: int, prefix: str, gaps: Column, matches: Column) -> Column:
    """Spans of ``matches``, which follow the stretches of ``gaps`` characters in turn.

    Appending to an array copies it, so spans are gathered in blocks: the time
    stays about linear in a text with a hundred thousand matches.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        stop = start + F.length(pair["match"])
        value = F.regexp_replace(pair["match"], prefix, "") if prefix else pair["match"]
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind"), value.alias("value")
        ).cast(_SPAN)
        return F.struct(
            stop.alias("at"),
            F.when(F.length(value) >= least, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"),
        )

    def add_block(state: Column, block: Column) -> Column:
        return F.aggregate(
            block, F.struct(state["at"].alias("at"), none.alias("out")), add,
            lambda done: F.struct(done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out")),
        )

    def blocks(pairs: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), (F.size(pairs) / BLOCK).cast("int")), lambda i: F.slice(pairs, i * BLOCK + 1, BLOCK)
        )

    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    # The array of one element lets Spark build the pairs once, not once a block.
    return F.aggregate(
        F.flatten(F.transform(F.array(pairs), blocks)),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("out")),
        add_block, lambda state: F.flatten(state["out"]),
    )


def find_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``spans``: start, stop, kind and value of every candidate, by start, then kind.

    Offsets count characters, ``stop`` is exclusive. Matches of one kind don't
    overlap; those of different kinds may. Null and empty texts have none.
    """
    out = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    out = out.drop(text_col)
    for kind, pattern, _, _ in KINDS:
        out = out.withColumn(f"_gaps_{kind}", F.transform(F.split("_text", pattern, -1), lambda x: F.length(x).cast("bigint")))
        out = out.withColumn(f"_found_{kind}", F.when(
            F.size(f"_gaps_{kind}") > 1, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
        ).otherwise(F.array().cast("array<string>")))
    spans = [
        _spans(i, kind, least, prefix, F.col(f"_gaps_{kind}"), F.col(f"_found_{kind}"))
        for i, (kind, _, least, prefix) in enumerate(KINDS)
    ]
    made = ["_text", *[f"_{what}_{kind}" for what in ("gaps", "found") for kind, *_ in KINDS]]
    return out.withColumn("spans", F.array_sort(F.concat(*spans))).drop(*made)


def ownership(candidates: DataFrame, shared_owners: int = SHARED_OWNERS) -> DataFrame:
    """Per secret hash: n_repositories, n_owners and shared (at least ``shared_owners`` owners hold it).

    ``candidates`` has hash, repository and owner; null repositories and owners
    count as one each. A hash is reduced to its distinct holders before it is
    counted, so the most copied example costs as many rows as it has holders.
    """
    holders = candidates.select(
        "hash", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository")
    ).distinct()
    by_owner = holders.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("hash").agg(
        F.sum("n").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners")
    ).withColumn("shared", F.col("n_owners") >= shared_owners)


def looks_random(value: Column) -> Column:
    """Long enough, with both letters and digits, and no run of one repeated character."""
    return (
        (F.length(value) >= LIVE_LENGTH) & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(r"(.)\1{4}")
    )


def secret_ownership(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository: Column | None = None,
    owner: Column | None = None, shared_owners: int = SHARED_OWNERS,
) -> DataFrame:
    """One row per input row: doc_id, spans, n_example and n_live.

    ``spans`` are those of ``find_candidates`` with the hash of the value in
    place of the value. ``n_example`` counts the row's distinct values that at
    least ``shared_owners`` owners hold, ``n_live`` those that one owner holds
    and that look random. The other values are undecided. An empty table gives
    an empty result; repeated rows are counted separately and give one row each.
    """
    repository = F.lit("") if repository is None else repository
    owner = F.lit("") if owner is None else owner
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        repository.cast("string").alias("repository"), owner.cast("string").alias("owner"),
    )
    found = find_candidates(rows).withColumn("spans", F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"),
        F.sha2(s["value"], 256).alias("hash"), looks_random(s["value"]).alias("random"),
    ))).withColumn("_row", F.monotonically_increasing_id())
    found = stored(found, "secret-candidates")
    each = found.select("_row", "repository", "owner", F.explode("spans").alias("s")).select(
        "_row", "repository", "owner", F.col("s.hash").alias("hash"), F.col("s.random").alias("random")
    ).distinct()
    held = ownership(each, shared_owners)
    judged = each.join(held, "hash").groupBy("_row").agg(
        F.count_if("shared").alias("n_example"),
        F.count_if((F.col("n_owners") == 1) & F.col("random")).alias("n_live"),
    )
    return found.join(judged, "_row", "left").select(
        "doc_id", "spans", F.coalesce("n_example", F.lit(0)).alias("n_example"), F.coalesce("n_live", F.lit(0)).alias("n_live")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document. Its source is the owner, and a source's documents in one language a repository."""
    docs = corpus_table(spark, data_dir, "documents")
    found = secret_ownership(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"), "n_example", "n_live"
    )
