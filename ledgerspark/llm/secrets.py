"""Secret scanning with a random forest that removes false positives.

Candidates are long mixed runs of characters, and shorter values that are
assigned to a credential's name. A forest judges each by its length, its
character transitions, how much of it is made of dictionary words, the path
the text came from, and the words before it. It learns from labelled findings;
where none are given, from those candidates whose wording settles them.

All steps are DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import corpus_table, written

#: Shortest value considered by itself, and when assigned to a credential's name.
LONG, ASSIGNED = 16, 8
CREDENTIAL = r"(?i)(token|secret|passw|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth)"
#: A word's runs of such characters, with the padding of base64, and what stands between them.
CORE = "A-Za-z0-9_+/.~-"
PIECES = rf"[{CORE}]++(?:={{1,2}}(?![=\"'`{CORE}]))?|[^{CORE}]++"
#: A credential's name with its sign of assignment, and the whole value: up to the closing quote, or
#: without quotes up to white space, a delimiter or the next parameter of a URL.
NAME = CREDENTIAL + r"[A-Za-z0-9_.-]*+[\"'`\])]*+\s*+[=:]++>?\s*+"
BARE = r"\s\"'`,;<>(){}\[\]\\"
VALUE = (
    r"(?:\"(?:[^\"\\\r\n]++|\\.)++\"|'(?:[^'\\\r\n]++|\\.)++'|`[^`\r\n]++`"
    rf"|[\"'`]?(?=[^{BARE}]{{8}})(?:[^&{BARE}]|&(?![A-Za-z0-9_.-]*+=))++)"
)
PLACEHOLDER = r"(?i)(example|sample|dummy|changeme|placeholder|your[_-]|xxxx|\*\*\*\*|1234567|(.)\2{5})"
#: Key formats that providers publish.
PROVIDER_KEY = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})$"
TEST_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"
#: Words that occur at least so often in the corpus make up the dictionary.
COMMON = 5
#: Labelled findings that the forest learns from, at most.
LEARNT = 20_000
SECRET_FROM = 0.5
MASK = "[SECRET]"

FEATURES = [
    "size", "digits", "upper", "lower", "marks", "transitions", "distinct", "hexadecimal", "dictionary",
    "test_path", "named", "assigned", "in_quotes", "credential_value",
]


def candidates(documents: DataFrame) -> DataFrame:
    """Rows of (doc_id, path, value, before, quoted, occurrences): every candidate
    value of each text once, with what is before its first place: a credential's
    name, or up to three words and the name within its own word.

    `documents` has doc_id, text and source (its path; may be null). Null and
    empty texts have no candidates.
    """
    text = F.coalesce("text", F.lit(""))
    df = documents.select("doc_id", F.col("source").cast("string").alias("path"), text.alias("text"))
    df = df.withColumn("names", F.col("text").rlike(CREDENTIAL))
    found = _assigned_values(df.where("names")).unionByName(_runs(df))
    named = F.col("before").rlike(CREDENTIAL + r"\S*\s*[=:]+>?\s*$")
    found = found.where((F.length("value") >= LONG) | (named & (F.length("value") >= ASSIGNED)))
    first = F.min_by(F.struct("before", "quoted"), F.struct(~named, F.col("before"), F.col("quoted"))).alias("first")
    return found.groupBy("doc_id", "path", "value").agg(first, F.count("*").alias("occurrences")).select(
        "doc_id", "path", "value", "first.before", "first.quoted", "occurrences"
    )


def _assigned_values(df: DataFrame) -> DataFrame:
    """The whole values that are assigned to a credential's name."""
    df = df.select("doc_id", "path", F.explode(F.regexp_extract_all("text", F.lit(NAME + VALUE), 0)).alias("found"))
    df = df.withColumn("before", F.regexp_extract("found", "^" + NAME, 0))
    df = df.withColumn("value", F.substring("found", F.length("before") + 1, F.length("found")))
    return df.select(
        "doc_id", "path", "before", F.regexp_replace("value", "^[\"'`]|[\"'`]$", "").alias("value"),
        F.col("value").rlike("^[\"'`]").alias("quoted"),
    )


def _runs(df: DataFrame) -> DataFrame:
    """All other runs of characters in each word, with the name directly before them."""
    others = F.when(F.col("names"), F.regexp_replace("text", f"({NAME}){VALUE}", '$1"" ')).otherwise(F.col("text"))
    df = df.select("doc_id", "path", F.split(others, r"[ \t\r\n]+").alias("words"))
    df = df.withColumn(
        "at",
        F.filter(
            F.transform("words", lambda w, i: F.when(F.length(w) >= ASSIGNED, F.struct(i.alias("i"), w.alias("w")))),
            lambda x: x.isNotNull() & x.w.rlike(r"[0-9+/=]|[a-z][A-Z]"),
        ),
    )
    df = df.select("doc_id", "path", "words", F.explode("at").alias("at"))
    before = F.concat_ws(" ", F.slice("words", F.greatest(F.col("at.i") - 2, F.lit(1)), F.least(F.col("at.i"), F.lit(3))))
    df = df.select("doc_id", "path", before.alias("words"), F.regexp_extract_all("at.w", F.lit(PIECES), 0).alias("pieces"))
    piece = lambda k: F.coalesce(F.get("pieces", k), F.lit(""))
    run = lambda p, k: F.when(
        (F.length(p) >= ASSIGNED) & p.rlike(f"^[{CORE}]"),
        F.struct(p.alias("value"), piece(k - 2).alias("name"), piece(k - 1).alias("sign")),
    )
    df = df.select("doc_id", "path", "words", F.explode(F.filter(F.transform("pieces", run), lambda r: r.isNotNull())).alias("run"))
    name = F.concat("run.name", F.regexp_replace("run.sign", r"[\"'`\\\[\](){}]", ""))
    return df.select(
        "doc_id", "path", F.concat_ws(" ", "words", name).alias("before"), "run.value", F.col("run.sign").rlike("[\"'`]$").alias("quoted")
    )


def _letter_runs(value: Column) -> Column:
    return F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), 0)


def dictionary(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The letter runs inside candidates that are common words of the corpus."""
    runs = written(found.select(F.explode(_letter_runs(F.col("value"))).alias("word")).distinct(), "letter-runs")
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 3)
    return words.join(runs, "word", "left_semi").groupBy("word").count().where(F.col("count") >= COMMON).select("word")


def with_features(found: DataFrame, common: DataFrame) -> DataFrame:
    """Adds the forest's features to distinct candidates."""
    size = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    covered = (
        found.select("value").distinct()
        .select("value", F.explode(_letter_runs(F.col("value"))).alias("word"))
        .join(common, "word", "left_semi")
        .groupBy("value")
        .agg(F.sum(F.length("word")).alias("covered"))
    )
    number = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return found.join(covered, "value", "left").select(
        found["*"],
        size.cast("double").alias("size"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("upper"),
        share("[a-z]").alias("lower"),
        share("[^A-Za-z0-9]").alias("marks"),
        share("[0-9](?=[^0-9])|[a-z](?=[^a-z])|[A-Z](?=[^A-Z])").alias("transitions"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("distinct"),
        number(F.col("value").rlike("^[0-9a-fA-F]+$")).alias("hexadecimal"),
        (F.coalesce("covered", F.lit(0)) / size).alias("dictionary"),
        number(F.col("path").rlike(TEST_PATH)).alias("test_path"),
        number(F.col("before").rlike(CREDENTIAL)).alias("named"),
        number(F.col("before").rlike(r"[=:]+>?\s*$")).alias("assigned"),
        number(F.col("quoted")).alias("in_quotes"),
        number(F.col("before").rlike(CREDENTIAL + r"\S*\s*[=:]+>?\s*$")).alias("credential_value"),
    )


def settled_labels(found: DataFrame) -> DataFrame:
    """Labels (value, before, label) of candidates whose wording settles them:
    1 for provider keys and mixed values assigned to a credential's name, 0 for placeholders,
    plain numbers, plain words, and host or file names."""
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]") & ~F.col("value").rlike(r"\s")
    label = (
        F.when(F.col("value").rlike(PLACEHOLDER) | F.col("value").rlike(r"^[0-9.,:/-]+$|^[A-Za-z]+$|^[a-z]+([._/-][a-z0-9]+)+$"), 0)
        .when(F.col("value").rlike(PROVIDER_KEY) | F.col("before").rlike(CREDENTIAL + r"\S*\s*[=:]+>?\s*$") & mixed, 1)
    )
    return found.select("value", "before", label.alias("label")).where("label IS NOT NULL").distinct()


def secret_findings(documents: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Every candidate of `documents` (doc_id, text, source) judged: doc_id,
    path, value, occurrences, before (the words before its first place),
    probability and is_secret.

    `labels` has value, before and label (1 secret, 0 not) of reviewed
    findings; without it, settled_labels() is used. The forest learns from at
    most LEARNT of them, the least by hash, half of each label. If only one
    label occurs, every candidate without a label of its own gets
    probability 0.

    A text without candidates has no rows, and so has an empty table. Repeated
    rows of a document give one row per value; a null doc_id is kept.
    """
    found = written(candidates(documents), "secret-candidates")
    judged = written(with_features(found, dictionary(documents, found)), "secret-features")
    labels = settled_labels(found) if labels is None else labels.select("value", "before", "label")
    learnt = judged.dropDuplicates(["value", "before"]).join(labels, ["value", "before"])
    by_label = {
        label: learnt.where(F.col("label") == label).orderBy(F.xxhash64("value", "before"), "value", "before").limit(LEARNT // 2)
        for label in (0, 1)
    }
    learnt = written(by_label[0].unionByName(by_label[1]), "secret-labels")
    if learnt.select("label").distinct().count() < 2:
        known = learnt.select("value", F.col("label").cast("double").alias("probability")).dropDuplicates(["value"])
        judged = judged.join(known, "value", "left").withColumn("probability", F.coalesce("probability", F.lit(0.0)))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=8, seed=7).fit(assembler.transform(learnt))
        judged = forest.transform(assembler.transform(judged)).withColumn("probability", vector_to_array("probability")[1])
    return judged.select(
        "doc_id", "path", "value", "occurrences", "before", "probability", (F.col("probability") >= SECRET_FROM).alias("is_secret")
    )


def mask_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """`documents` with every secret value of `findings` replaced by MASK, and
    n_chars, where there is one, counted anew. No row is dropped. Longer values
    go first, as they can contain others."""
    longest = F.sort_array(F.collect_set(F.struct(F.length("value").alias("size"), "value")), asc=False)
    secrets = findings.where("is_secret").groupBy(F.col("doc_id").alias("__found_in")).agg(longest["value"].alias("__secret_values"))
    text = F.aggregate(F.coalesce("__secret_values", F.array().cast("array<string>")), F.col("text"), lambda t, v: F.replace(t, v, F.lit(MASK)))
    masked = documents.join(secrets, F.col("doc_id").eqNullSafe(F.col("__found_in")), "left").withColumn("text", text)
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return masked.select(*documents.columns)


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials written in documents, with the probability that each is real."""
    return secret_findings(corpus_table(spark, root, "documents"))
