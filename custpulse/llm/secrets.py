"""Secrets in documents, told apart by who else has them.

Everything here is DataFrame work.  Patterns give candidate values.  Counting, over the
whole corpus, in how many repositories and by how many owners each value appears
separates examples that everybody copies from a credential that one owner leaked.
Values are hashed where they are found: none is written to storage or sent elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from custpulse.llm.common import documents, limited_broadcast, stored

# Kind, pattern, group of the value, least length of the value.  The first three are
# always reported.  The last is any long run that mixes letters and digits; it's
# reported only if it looks like a credential of few owners.
KINDS = [
    ("assign", r"""(?:(?i)(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("value", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}", 0, 20),
]


def _found(text: str, pattern: str, group: int) -> Column:
    """The matches with the length of the text before each: lengths add up to the positions.

    Of a match there is its size, and of its value the length, digest and number of different characters.
    """
    def described(match: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(F.length(match).alias("size"), F.length(value).alias("length"), F.sha2(value, 256).alias("digest"),
                        F.size(F.array_distinct(F.split(value, ""))).alias("characters"))

    both = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda part: F.length(part)).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), described).alias("found"))
    return F.when(F.col(text).rlike(pattern), both)


def secret_findings(docs: DataFrame, repository: str, owner: str, max_owners: int = 3,
                    least_characters: int = 10) -> tuple[DataFrame, DataFrame]:
    """Stored rows of the documents, and the secrets found in them.

    ``docs`` needs doc_id, text and the columns named as repository and owner; others are
    ignored.  Rows are (row, doc_id, text_key), one for each document, repeated ones
    too; null and empty texts have no findings.  Findings are row, text_key, kind, rank
    (of the kind), start and end in characters, digest (SHA-256 of the value), repositories, owners and verdict:
    'example' if more than ``max_owners`` owners have the value, else 'live' if it has at
    least ``least_characters`` different characters, else 'plain'.  Null repositories or
    owners count as one.
    """
    texts = docs.select("doc_id", F.col(repository).cast("string").alias("repository"),
                        F.col(owner).cast("string").alias("owner"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", F.xxhash64("text").alias("text_key"),
        *(_found("text", pattern, group).alias(kind) for kind, pattern, group, _ in KINDS)), "secret-rows")

    parts = []
    in_order = Window.partitionBy("row").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    for rank, (kind, _, _, least) in enumerate(KINDS):
        each = (rows.where(F.col(kind).isNotNull())
                .select("row", "text_key", "repository", "owner", F.posexplode(kind).alias("pos", "m"))
                .withColumn("end", F.sum(F.col("m.gap") + F.coalesce("m.found.size", F.lit(0))).over(in_order))
                .where(F.col("m.found.length") >= least))
        parts.append(each.select("row", "text_key", "repository", "owner", F.lit(kind).alias("kind"), F.lit(rank).alias("rank"),
                                 (F.col("end") - F.col("m.found.size")).alias("start"), "end", "m.found.digest",
                                 "m.found.characters"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    every = stored(every, "secret-candidates")

    spread = (every.select("digest", "owner", "repository").distinct()
              .groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("digest").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners")))
    varied = F.col("characters") >= least_characters
    verdict = F.when(F.col("owners") > max_owners, "example").when(varied, "live").otherwise("plain")
    judged = every.drop("repository", "owner").join(spread, "digest").withColumn("verdict", verdict)

    # A further value counts only where no other secret lies.
    base = (every.where("kind != 'value'").groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("taken")))
    added = (judged.where("kind = 'value' AND verdict = 'live'").join(base, "row", "left")
             .where(F.expr("taken IS NULL OR NOT exists(taken, t -> t.start < end AND start < t.end)")).drop("taken"))
    return rows.select("row", "doc_id", "text_key"), judged.where("kind != 'value'").unionByName(added)


def without_secrets(docs: DataFrame, repository: str, owner: str, mark: str = "[SECRET]") -> DataFrame:
    """The documents, all columns kept, with every reported secret replaced by a mark.

    Copied examples are replaced too: a value doesn't become safe by being copied.
    """
    _, findings = secret_findings(docs, repository, owner)
    spans = (findings.select("text_key", "start", "end").distinct()
             .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("secret_spans")))
    spans = limited_broadcast(stored(spans, "secret-spans"), 1_000_000)
    clean = F.expr(f"""aggregate(s.secret_spans, named_struct('at', 0L, 'out', ''),
        (a, x) -> IF(x.start >= a.at,
            named_struct('at', CAST(x.end AS BIGINT), 'out',
                a.out || substring(d.text, CAST(a.at + 1 AS INT), CAST(x.start - a.at AS INT)) || '{mark}'),
            named_struct('at', greatest(a.at, CAST(x.end AS BIGINT)), 'out', a.out)),
        a -> a.out || substring(d.text, CAST(a.at + 1 AS INT)))""")
    joined = docs.alias("d").join(spans.alias("s"), F.xxhash64(F.col("d.text").cast("string")) == F.col("s.text_key"), "left")
    text = F.when(F.col("s.secret_spans").isNull(), F.col("d.text")).otherwise(clean)
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: how many of each kind and where, with a digest of the
    places.  A document counts as a repository and its source as the owner."""
    docs = documents(spark, tables_dir)
    rows, findings = secret_findings(docs, "doc_id", "source")
    spans = (findings.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "verdict"))).alias("found")))
    joined = rows.join(spans, "row", "left").withColumn("found", F.coalesce("found", F.expr("filter(array(named_struct("
        "'start', 0L, 'rank', 0, 'end', 0L, 'kind', '', 'verdict', '')), x -> false)")))
    text = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    def count(condition: str) -> Column:
        return F.expr(f"CAST(size(filter(found, x -> {condition})) AS BIGINT)")

    return joined.select(
        "doc_id", *(count(f"x.kind = '{kind}'").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(F.expr(text.format("filter(found, x -> x.rank < 3)")), 256).alias("base_sha256"),
        F.expr(text.format("found")).alias("spans"), count("x.verdict = 'live'").alias("n_live"),
        count("x.verdict = 'example'").alias("n_example"))
