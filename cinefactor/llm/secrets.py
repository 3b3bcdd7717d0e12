"""Credentials in texts: random-looking strings, with false positives removed by a random forest.

Every unbroken run of 16 or more letters, digits and ``+/_-`` is a candidate, and
so are values of 4 or more characters of any kind that are assigned to a credential
word, and passwords in URLs. The forest sees how long it is, how often it changes between kinds of characters, how
much of it ordinary words make up, whether the path looks like test data, and
what the neighbouring words are. It learns from labelled findings; where none are
given, from findings whose form and surroundings leave no doubt. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefactor.llm.storage import stored

CANDIDATE = "[A-Za-z0-9+/_-]{16,}"
CREDENTIAL_NAMES = "token|secret|passw|pwd|passphrase|credential|bearer|auth|(?:api|access|private|secret)[_-]?key"
CREDENTIAL_WORDS = f"(?i){CREDENTIAL_NAMES}|://[^/\\s:@]*:$"
NAME = f"(?i)(?:{CREDENTIAL_NAMES})[\\w-]*[\"'\\]]*\\s*"
# A quoted value ends at its quote, another one before closing punctuation or the next parameter.
ASSIGNED = (NAME + "(?::=|=>|[:=]+)\\s*[\"']?((?<=\")[^\\s\"]{4,}|(?<=')[^\\s']{4,}"
            "|(?<![\"'])[^\\s\"'=:]\\S{3,}?(?=[,;.)\\]}]*(?:\\s|$)|&[\\w-]+=))")
URL_PASSWORD = "://[^/\\s:@]*:([^\\s/]+)@"
TEST_PATHS = "(?i)(^|[/_.-])(tests?|examples?|samples?|fixtures?|docs?|mocks?)([/_.-]|$)"
FEATURES = ["length", "transitions", "digits", "dictionary", "test_path", "credential_word", "assigned"]


def common_words(texts: DataFrame, text_col: str = "text", size: int = 300) -> list[str]:
    """The ``size`` words of 3 to 8 letters that occur in most texts, longest first."""
    words = F.array_distinct(F.filter(F.split(F.lower(text_col), r"[^\p{L}]+"), lambda w: F.length(w).between(3, 8)))
    counts = texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    return sorted((r.word for r in counts.orderBy(F.desc("texts"), "word").limit(size).collect()), key=lambda w: (-len(w), w))


def candidates(texts: DataFrame, id_col: str, text_col: str, path_col: str | None) -> DataFrame:
    """``id, path, position, candidate, before, after``: candidates with two words before and one after them."""
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    text = F.col(text_col)
    words = texts.where(text.rlike(CANDIDATE) | text.rlike(ASSIGNED) | text.rlike(URL_PASSWORD)).select(
        F.col(id_col).alias("id"), path.alias("path"), F.split(text_col, r"\s+").alias("words"))

    def possible(w: Column, i: Column) -> Column:
        last = F.coalesce(F.get("words", i - 1), F.lit(""))
        return ((F.length(w) >= 16) & w.rlike(CANDIDATE)) | w.rlike("[:=]") | last.rlike("[:=]>?$")

    places = F.filter(F.transform("words", lambda w, i: F.when(possible(w, i), i)), lambda i: i.isNotNull())
    found = words.withColumn("position", F.explode(places))

    def word(shift: int) -> Column:
        return F.coalesce(F.get("words", F.col("position") + shift), F.lit(""))

    found = found.select("id", "path", "position", word(0).alias("here"), word(1).alias("after"),
                         F.concat_ws(" ", word(-2), word(-1), F.lit("")).alias("lead"))
    name = F.regexp_extract("lead", f"({NAME}(?::=|=>|[:=]+)?\\s*)$", 1)
    values = F.concat(F.regexp_extract_all(F.concat(name, "here"), F.lit(ASSIGNED)), F.regexp_extract_all("here", F.lit(URL_PASSWORD)))
    found = found.withColumn("values", values).withColumn("runs", F.regexp_extract_all("here", F.lit(f"({CANDIDATE})")))
    others = F.filter("runs", lambda run: ~F.exists("values", lambda value: F.contains(value, run)))
    return found.withColumn("candidate", F.explode(F.concat(F.array_distinct("values"), others))).select(
        "id", "path", "position", "candidate", F.concat("lead", F.expr("substring_index(here, candidate, 1)")).alias("before"), "after")


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the columns of ``FEATURES``."""
    text = F.col("candidate")
    length = F.length(text).cast("double")
    changes = F.regexp_count(text, F.lit("[a-z](?=[^a-z])|[A-Z](?=[^A-Za-z])|[0-9](?=[^0-9])|[+/_-](?=[A-Za-z0-9])"))
    rest = F.regexp_replace(F.lower(text), "|".join(dictionary), "") if dictionary else text
    return found.withColumns({
        "length": length, "transitions": changes / length, "digits": F.regexp_count(text, F.lit("[0-9]")) / length,
        "dictionary": 1 - F.length(rest) / length,
        "test_path": F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)).cast("double"),
        "credential_word": F.col("before").rlike(CREDENTIAL_WORDS).cast("double"),
        "assigned": F.col("before").rlike("[=:]\\W*$").cast("double")})


def undoubted_findings(found: DataFrame) -> DataFrame:
    """Label candidates whose form and surroundings leave no doubt, and leave out the others.

    Known key formats, and mixed strings assigned to a credential word, are
    secrets; plain words and plain numbers are not.
    """
    text = F.col("candidate")
    known = text.rlike("^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[0-9A-Za-z-]{20,})$")
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]") & (F.col("transitions") >= 0.2)
    named = F.col("before").rlike(CREDENTIAL_WORDS) & F.col("before").rlike("[=:]\\W*$")
    plain = text.rlike("^([A-Za-z]?[a-z/_-]+|[A-Z/_-]+|[0-9-]+)$")
    return found.withColumn("label", F.when(known | (mixed & named), 1.0).when(plain & ~named, 0.0)).where("label is not null")


def _clear_examples(found: DataFrame) -> DataFrame:
    """A few generated candidates of either label, so that both are known whatever the texts hold."""
    number = found.sparkSession.range(40)
    digest = F.sha2(F.col("id").cast("string"), 256)
    letters = F.translate(digest, "0123456789", "ghijklmnop")

    def examples(candidate: Column, before: str, label: float) -> DataFrame:
        return number.select(candidate.alias("candidate"), F.lit(before).alias("before"), F.lit(label).alias("label"))

    short = F.concat(F.upper(F.substring(letters, 1, 1)), F.substring(digest, 2, 5), F.lit("!7"), F.substring(letters, 9, 3))
    found = examples(F.substring(digest, 1, 40), 'token = "', 1.0).unionByName(examples(F.substring(letters, 1, 18), "", 0.0))
    for before in ('password = "', "db://user:"):
        found = found.unionByName(examples(short, before, 1.0))
    found = found.unionByName(examples(F.expr("substring(translate(sha2(cast(id as string), 256), '0123456789', 'ghijklmnop'), 1, 4 + id % 8)"),
                                       "the password: ", 0.0))
    return found.withColumn("path", F.lit(None).cast("string"))


def train_filter(findings: DataFrame, per_label: int = 20_000, seed: int = 7) -> RandomForestClassificationModel:
    """Fit the forest on findings with ``FEATURES`` and a ``label`` of 1.0 for secrets.

    At most ``per_label`` findings of each label are used, those with the smallest hash.
    """
    order = F.xxhash64("candidate", "before")
    parts = [findings.where(F.col("label") == label).orderBy(order).limit(per_label).select("label", *FEATURES) for label in (0.0, 1.0)]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(parts[0].unionByName(parts[1]))
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed).fit(rows)


def find_secrets(texts: DataFrame, findings: DataFrame | None = None, path_col: str | None = None, min_score: float = 0.5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probable credentials in every text.

    ``findings``, if given, has ``candidate, before, path, label`` rows judged
    by people. Returns per finding: the id column, ``position`` (the word, from 0),
    ``secret_start`` (its first four characters), ``secret_sha256`` and
    ``score``, at least ``min_score``. The secret itself is not repeated. Null
    and empty texts have none; repeated rows give repeated findings.
    """
    dictionary = common_words(texts, text_col)
    found = stored(with_features(candidates(texts, id_col, text_col, path_col), dictionary), "secret-candidates")
    labelled = undoubted_findings(found) if findings is None else with_features(findings, dictionary)
    columns = ["candidate", "before", "label", *FEATURES]
    model = train_filter(labelled.select(columns).unionByName(with_features(_clear_examples(found), dictionary).select(columns)))
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    return scored.select(F.col("id").alias(id_col), "position", F.substring("candidate", 1, 4).alias("secret_start"),
                         F.sha2("candidate", 256).alias("secret_sha256"),
                         vector_to_array("probability")[1].alias("score")).where(F.col("score") >= min_score)
