"""Find secrets in texts: a broad pattern proposes, a random forest rejects false positives.

A candidate is a run of at least 16 characters of a key alphabet, or any value that follows a secret word
such as "password", whatever its length and characters. The forest judges its length, how often the kind of character changes, how much of it common words cover, the
path, and the words next to it; it learns from labelled findings. The fitted trees become
one SQL expression, so a scan is a single pass over the texts without a shuffle.

Defined cases: null texts stay null and have no candidates; a candidate that occurs twice is
judged twice, each time by its own neighbours; a missing path counts as an empty one; without labelled
findings of both kinds the fit is an error.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.arrays import let
from featurelab.llm.secret_examples import made_findings
from featurelab.sources.tables import read_table

KEY = "A-Za-z0-9+/_-"
NAMES = "token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
#: A name with a secret word in it, and what stands between it and its value. Without a sign between them, the next word is the value unless it is a name itself.
NAMED = (f"(?<![\\w.-])[\\w.-]{{0,40}}?(?i:{NAMES})[\\w.-]{{0,20}}+[\"']?[ \\t]{{0,8}}+(?:(?:=>|:=|==?|:|is[ \\t])[ \\t]{{0,8}}+(?:(?i:bearer|basic|token)[ \\t]+)?"
         f"|(?<=[ \\t])(?!is[ \\t]|[\\w.-]{{0,40}}?(?i:{NAMES})|[\\w.-]{{1,60}}+[\"']?[ \\t]{{0,8}}[=:]))")
#: A quoted value ends at its quote; any other at white space, a quote, or the next parameter of a URL, without the punctuation of the sentence.
VALUE = "(?:(?<=\")[^\"\\r\\n]++(?=\")|(?<=')[^'\\r\\n]++(?=')|[^\\s\"'<>=:][^\\s\"'<>]*?(?=&[\\w.-]{1,40}=|[,;.)\\]}]{0,3}+(?:[\\s\"'<>]|\\z)))"
#: Group 1 is the name before a value, empty for a run of key characters. Of those, '=' is only padding at the end.
CANDIDATE = f"({NAMED}[\"']?){VALUE}|(?<![{KEY}])[{KEY}]{{16,}}+(?:==?(?![=\"'{KEY}]))?"
NEIGHBOURS = 60
#: So many pieces with their candidates have NEIGHBOURS characters at least, as each has a name and a value or 16 characters.
REACH = 15
#: Words that names and placeholders are made of.
WORDS = ("access|account|admin|api|app|background|build|change|class|client|config|data|default|demo|example|file|final|get|header|here|home|image"
         "|index|key|list|main|name|note|page|password|path|private|public|release|sample|secret|server|set|static|style|test|token|user|value"
         "|version|xxx+|your|---+|___+|===+")
SECRET_WORDS = f"(?i)({NAMES})"
ASSIGNED = f"(?i)({NAMES})[\\w.-]*[\"']?\\s*(=>|:=|==?|:)\\s*[\"']?$"
OTHER_WORDS = r"(?i)(sha-?\d|md5|checksum|commit|digest|integrity|revision|uuid|guid|hash)"
SIDE_PATHS = r"(?i)(test|example|sample|fixture|doc|readme|lock|\.min\.)"


def features(candidate: Column, before: Column, after: Column, path: Column) -> Column:
    """Array of the figures that the forest sees."""
    n = F.length(candidate).cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(candidate, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")

    def flag(c: Column) -> Column:
        return c.cast("double")

    return F.array(
        F.least(n, F.lit(200.0)), F.length(kinds) / n, F.length(F.regexp_replace(candidate, "[^0-9]", "")) / n,
        F.size(F.array_distinct(F.split(F.left(candidate, F.lit(200)), ""))) / F.least(n, F.lit(200.0)),
        1 - F.length(F.regexp_replace(F.lower(candidate), WORDS, "")) / n,
        flag(candidate.rlike("^[0-9a-fA-F]+$")), flag(before.rlike(SECRET_WORDS)), flag(before.rlike(OTHER_WORDS)),
        flag(before.rlike("[=:>]\\s*[\"']?$")), flag(after.rlike("^[\"']")), flag(path.rlike(SIDE_PATHS)),
        flag(before.rlike(ASSIGNED)), flag(candidate.rlike("^[A-Za-z]?[a-z]*$")), F.length(F.regexp_replace(candidate, "[A-Za-z0-9]", "")) / n,
    )


def fit(findings: DataFrame, trees: int = 25, depth: int = 6, seed: int = 3):
    """Random forest over labelled findings (before, candidate, after, path, is_secret)."""
    path = F.coalesce("path", F.lit(""))
    rows = findings.where("candidate is not null and is_secret is not null").select(
        array_to_vector(features(F.col("candidate"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit("")), path)).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    )
    if rows.select("label").distinct().count() < 2:
        raise ValueError("labelled findings must hold secrets and false positives")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt").fit(rows)


def votes(model, figures: Column) -> Column:
    """Share of the model's trees that call a candidate with these figures a secret."""

    def decided(node) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(figures[split.featureIndex()] <= split.threshold(), decided(node.leftChild())).otherwise(decided(node.rightChild()))

    total = F.lit(0.0)
    for tree in model.trees:
        total = total + decided(tree._java_obj.rootNode())
    return total / len(model.trees)


def scanned(text: str | Column, path: Column, model) -> Column:
    """Struct of the text's ``pieces`` between candidates and its ``findings`` (candidate, score), in order."""
    text = F.col(text) if isinstance(text, str) else text
    nothing = F.lit("")
    path = F.coalesce(path, nothing)
    names, found = (F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(group)) for group in (1, 0))
    cut = F.struct(F.split(text, CANDIDATE, -1).alias("between"), names.alias("names"), found.alias("found"))

    def parted(x: Column) -> Column:
        """A name belongs to the text before its value."""
        return F.struct(
            F.transform(x["between"], lambda p, i: F.concat(p, F.coalesce(F.get(x["names"], i), nothing))).alias("pieces"),
            F.zip_with(x["found"], x["names"], lambda c, name: F.substring(c, F.length(name) + 1, F.length(c))).alias("found"))

    def with_sides(x: Column) -> Column:
        """Ends and beginnings of each piece with its candidate, as much of them as a neighbour can see."""
        whole = F.zip_with(x["pieces"], x["found"], lambda p, c: F.struct(
            F.right(F.concat(F.right(p, F.lit(NEIGHBOURS)), F.coalesce(c, nothing)), F.lit(NEIGHBOURS)).alias("end"),
            F.left(F.concat(F.left(p, F.lit(NEIGHBOURS)), F.left(F.coalesce(c, nothing), F.lit(NEIGHBOURS))), F.lit(NEIGHBOURS)).alias("start")))
        return F.struct(x["pieces"].alias("pieces"), x["found"].alias("found"), whole["end"].alias("ends"), whole["start"].alias("starts"))

    def judged(x: Column) -> Column:
        def before(i: Column) -> Column:
            first = F.greatest(i - REACH, F.lit(0))
            return F.right(F.concat(F.array_join(F.slice(x["ends"], first + 1, i - first), ""), F.right(F.get(x["pieces"], i), F.lit(NEIGHBOURS))), F.lit(NEIGHBOURS))

        def after(i: Column) -> Column:
            return F.left(F.array_join(F.slice(x["starts"], i + 2, F.lit(REACH)), ""), F.lit(NEIGHBOURS))

        seen = F.transform(x["found"], lambda c, i: F.struct(c.alias("candidate"), features(c, before(i), after(i), path).alias("figures")))
        return F.struct(x["pieces"].alias("pieces"), F.transform(
            seen, lambda f: F.struct(f["candidate"].alias("candidate"), votes(model, f["figures"]).alias("score"))).alias("findings"))

    return let(let(let(cut, parted), with_sides), judged)


def masked(text: str | Column, path: Column, model, threshold: float = 0.5, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced; all else stays as it is."""

    def joined(x: Column) -> Column:
        return F.array_join(F.transform(x["pieces"], lambda p, i: let(F.get(x["findings"], i), lambda f: F.concat(p, F.when(
            f.isNull(), "").when(f["score"] >= threshold, mask).otherwise(f["candidate"])))), "")

    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(CANDIDATE), let(scanned(text, path, model), joined)).otherwise(text)


def without_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; ``source`` serves as the path."""
    model = fit(made_findings(docs.sparkSession) if findings is None else findings)
    return docs.withColumn("text", masked("text", F.col("source"), model))


def document_secrets(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Candidates of every document, how many are secrets, and where: place among the candidates, SHA-256 and score of each secret."""
    docs, model = read_table(spark, base, "documents"), fit(made_findings(spark))
    found = docs.select("doc_id", F.coalesce(scanned("text", F.col("source"), model)["findings"], F.array()).alias("findings"))
    secrets = F.filter(F.transform("findings", lambda f, i: F.struct(
        i.alias("place"), F.sha2(f["candidate"], 256).alias("sha256"), f["score"].alias("score"))), lambda f: f["score"] >= threshold)
    return found.select("doc_id", F.size("findings").alias("n_candidates"), secrets.alias("secrets")).withColumn("n_secrets", F.size("secrets"))
