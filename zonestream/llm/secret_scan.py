"""Secrets in texts: candidate strings, and a random forest that drops false positives.

Candidates are issued forms of keys, whatever is assigned to a secret's name, and
long runs of key characters with a digit.  A forest over their
length, the changes between kinds of characters, the part that dictionary words
cover, the path and the neighbouring words tells secrets from identifiers and
checksums.  It learns from labelled findings; where there are none, findings that
their form or their assignment settles serve as labels.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.session import run_dir

ISSUED_FORMS = (r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|AIza[0-9A-Za-z_-]{35}|xox[abpr]-[0-9A-Za-z-]+"
                r"|[sr]k_live_\w+)")  # forms that only issued keys have
ISSUED = f"^{ISSUED_FORMS}$"
NAME = r"(?i:token|secret|passw(?:or)?d|api.?key|access.?key|credential)"
GIVES = r"[\"']?\s*+[:=]{1,3}+>?\s*+"
ASSIGNED = NAME + GIVES + r"[\"'`]?$"
# A quoted value ends with its quote, any other before white space, closing marks or the next assignment.
VALUE = (r"(?:\"(?!\")[^\r\n]+?(?=(?<!(?<!\\)\\)\")|'(?!')[^\r\n]+?(?=(?<!(?<!\\)\\)')"
         r"|[\"'`]?[^\s\"'`]\S*?(?=[&,;][\"']?\w+[\"']?[=:]|[\"'`,;.)}\]>]*+(?:\s|\z)))")
# Long runs of key characters with a digit, unless they are the name in an assignment.
RUN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
       rf"(?!(?<={NAME}){GIVES})")
CANDIDATE = f"{NAME}{GIVES}{VALUE}|(?<![A-Za-z0-9]){ISSUED_FORMS}(?![A-Za-z0-9])|{RUN}"
PLAIN_WORD = r"^[A-Za-z]+[.,;!?]?$"  # after a colon and a space it may be prose
NO_VALUE = r"(?i)^(null|none|nil|true|false|undefined|<.*>|\$?\{.*\}?)$"
SECRET_WORDS = r"(?i)(token|secret|passw|key|credential|auth|private|login)"
OTHER_WORDS = r"(?i)(sha|md5|hash|commit|digest|checksum|uuid|card|phone|order|serial|version)"
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|doc|vendor|lock)"
NEAR = 40               # characters on either side that count as neighbours
DICTIONARY_WORDS = 500
TRAINING_FINDINGS = 100_000  # about how many labelled findings the forest learns from at most
FEATURES = ["length", "changes", "digit_share", "word_share", "sample_path", "secret_near", "other_near"]


def row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def common_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words of 4 to 12 letters, in lower case."""
    words = docs.select(F.explode(F.split(text_col, "[^A-Za-z]+")).alias("word")).filter("length(word) between 4 and 12")
    counts = words.groupBy("word").count().groupBy(F.lower("word").alias("word")).agg(F.sum("count").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()]


def places(text: Column, pattern: Column) -> Column:
    """``start`` and ``value`` of every match of a pattern in a text, as an array."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.struct(F.lit(0).alias("upto"), F.array().cast("array<struct<start: int, value: string>>").alias("found"))
    return F.aggregate(
        F.filter(parts, lambda part: part["value"].isNotNull()), none,
        lambda done, part: F.struct(
            (done["upto"] + part["gap"] + F.length(part["value"])).alias("upto"),
            F.concat(done["found"], F.array(F.struct((done["upto"] + part["gap"]).alias("start"), part["value"].alias("value"))))
            .alias("found")),
        lambda done: done["found"])


def candidates(docs: DataFrame, words: list[str], id_col: str = "doc_id", text_col: str = "text",
               path_col: str = "source") -> DataFrame:
    """Each place of each candidate in each text, with the features of that place."""
    found = (docs.filter(F.col(text_col).rlike(CANDIDATE)).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(path_col).alias("path"),
                         row_key(id_col, text_col).alias("row"),
                         F.explode(places(F.col(text_col), F.lit(CANDIDATE))).alias("place"))
             .select("*", "place.*")
             .withColumn("name", F.regexp_extract("value", f"^{NAME}{GIVES}[\"'`]?", 0))
             .withColumn("start", F.col("start") + F.length("name"))
             .withColumn("value", F.expr("substring(value, length(name) + 1)")))
    near = f"greatest({NEAR}, length(name))"
    before = F.expr(f"substring(text, greatest(1, start + 1 - {near}), least(start, {near}))")
    after = F.expr(f"substring(text, start + 1 + length(value), {NEAR})")
    kinds = F.translate("value", ascii_uppercase + ascii_lowercase + digits, "A" * 26 + "a" * 26 + "0" * 10)
    length = F.length("value")
    covered = length - F.length(F.regexp_replace(F.lower("value"), "|".join(words) or "$^", ""))
    near = F.concat_ws(" ", before, after)
    return found.select(
        "doc_id", "row", "value", "start", length.cast("double").alias("length"), before.alias("before"),
        (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / length).alias("changes"),
        (F.length(F.regexp_replace("value", "[^0-9]", "")) / length).alias("digit_share"),
        (covered / length).alias("word_share"),
        F.coalesce(F.col("path").rlike(SAMPLE_PATH), F.lit(False)).cast("double").alias("sample_path"),
        near.rlike(SECRET_WORDS).cast("double").alias("secret_near"),
        near.rlike(OTHER_WORDS).cast("double").alias("other_near"))


def any_of(values: Column) -> Column:
    """A pattern that matches each of the values, the longer of two that start alike.

    Values of under 16 characters may be parts of common words, so they match only as whole words.
    """
    def one(value: Column) -> Column:
        exact = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        whole = F.concat(F.lit("(?<![A-Za-z0-9])"), exact, F.lit("(?![A-Za-z0-9])"))
        return F.when(F.length(value) < 16, whole).otherwise(exact)

    return F.array_join(F.transform(F.sort_array(values, asc=False), one), "|")


def settled_label() -> Column:
    """1 for issued forms and assignments to a secret's name, 0 for plain numbers and mere words, else null.

    A word after a name, a colon and a space may be prose and has no label.
    """
    prose = F.col("before").rlike(r":\s+$") & F.col("value").rlike(PLAIN_WORD)
    assigned = F.col("before").rlike(ASSIGNED)
    return (F.when(F.col("value").rlike(ISSUED), 1.0)
            .when(assigned & F.col("value").rlike(NO_VALUE), 0.0)
            .when(assigned & prose, F.lit(None))
            .when(assigned, 1.0)
            .when((F.col("digit_share") == 1) | (F.col("word_share") > 0.6), 0.0))


def learn_findings(labelled: DataFrame) -> PipelineModel | None:
    """A forest over findings with a ``label`` of 0 or 1, or None where they are all alike."""
    labelled = labelled.filter("label is not null")
    found = labelled.agg(F.count("*"), F.countDistinct("label")).first()
    if found[1] < 2:
        return None
    share = TRAINING_FINDINGS / found[0]
    if share < 1:
        labelled = labelled.filter(F.pmod(F.xxhash64("row", "value"), F.lit(1_000_000)) < int(1_000_000 * share))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=5, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``doc_id, row, value, start, length, score`` of every secret, scored 0.5 to 1.

    ``labelled`` holds findings as :func:`candidates` gives them, with a ``label``.
    A value that is judged a secret at one place is one at all its places in the
    text, each of which is listed.  Null and empty texts hold none.  Where the labels are all alike, they decide, and what
    has none counts as a secret.
    """
    path = run_dir(docs.sparkSession, "secrets")
    candidates(docs, common_words(docs, text_col), id_col, text_col, path_col) \
        .withColumn("label", settled_label()).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    model = learn_findings(found if labelled is None else labelled)
    if model is None:
        scored = found.withColumn("score", F.coalesce("label", F.lit(1.0)))
    else:
        scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
        if labelled is None:  # what form or assignment settles needs no guess
            scored = scored.withColumn("score", F.when(F.col("label") == 1, 1.0).otherwise(F.col("score")))
    values = (scored.filter("score >= 0.5").groupBy("row", "value").agg(F.max("score").alias("score"))
              .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("value", "score"))).alias("scores")))
    return (docs.filter(F.col(text_col).rlike(CANDIDATE))
            .select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row"))
            .join(values, "row")
            .select("doc_id", "row", "scores", F.explode(places(F.col("text"), any_of(F.map_keys("scores")))).alias("place"))
            .select("doc_id", "row", "place.value", "place.start", F.length("place.value").alias("length"),
                    F.col("scores")[F.col("place.value")].alias("score")))


def mask_secrets(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows with ``[secret]`` in place of every secret found in them."""
    may = F.coalesce(F.col(text_col).rlike(CANDIDATE), F.lit(False))
    values = secrets.groupBy("row").agg(F.collect_set("value").alias("secret_values"))
    masked = F.when(F.col("secret_values").isNull(), F.col(text_col)).otherwise(
        F.regexp_replace(text_col, any_of(F.col("secret_values")), F.lit("[secret]")))
    held = (docs.filter(may).withColumn("secret_row", row_key(id_col, text_col))
            .join(values.withColumnRenamed("row", "secret_row"), "secret_row", "left")
            .withColumn(text_col, masked).select(docs.columns))
    return docs.filter(~may).union(held)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's secrets lie, and how sure that is; the secrets themselves are left out."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "start", "length", "score")
