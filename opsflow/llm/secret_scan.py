"""Detect credentials with high-recall regexes, then filter false positives with a random forest."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.tables import deduplicate_by_id, materialize_for_join
from opsflow.operators.joins import salted_join
from opsflow.sources.scratch import materialize

REDACTED = "[SECRET]"
CONTEXT_CHARS = 48

# Matches, in order: a private key block, a password in a URL, any assigned value, any long token.
_CANDIDATE_ALTERNATIVES = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=:,\s]++(?:-(?!-))?+){1,8}+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        r"(?<=:)[^\s:@/]{4,64}+(?=@[\w-]++[.:/])",
        r"""(?=[^\s"'`,;=:]{6})(?!//)(?<=[=:] ?["']?)[^\s"'`,;]{6,}+""",
        r"(?<![+/-])[\w+/-]{16,}+(?:\.[\w+/-]{8,}+){0,2}+(?:={1,2}+(?![^\s\"'`,;])|(?![=:]))",
    ]
)
CANDIDATE_PATTERN = rf"(?<!\w)(?:{_CANDIDATE_ALTERNATIVES})"

# Prefixes of well-known API keys, JWTs and PEM blocks.
_KEY_PREFIX = r"^(A[KS]IA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|eyJ|-----B)"
# Keywords in a candidate's context or path that make it more or less likely to be a secret.
_CREDENTIAL_WORDS = (
    r"pass(word|wd|phrase)?|pwd|secret|token|key|credentials?|auth\w*|bearer"
)
_CHECKSUM_WORDS = (
    r"commit|sha\d*|md5|checksum|digest|hash|etag|uuid|\bid\b|_id|revision|version"
)
_SAMPLE_WORDS = r"example|sample|dummy|fake|placeholder|e\.g\."
_SAMPLE_PATHS = r"tests?|spec|fixtures?|examples?|docs?|\.md$|\.lock$"
_SETTINGS_PATHS = r"\.env|conf|settings|secret|deploy|\.ya?ml$|\.ini$|\.pem$"

# Rate features: regex match counts in the candidate, normalized by its length.
TRANSITIONS = {
    "class_changes": r"[a-z]++|[A-Z]++|\d++|[\W_]++",
    "letter_digit_changes": r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
    "case_changes": r"[a-z][A-Z]",
    "consonant_vowel_changes": r"(?i)[a-z&&[^aeiou]][aeiou]",
    "repeats": r"(.)(?=\1)",
    "digits": r"\d",
    "capitals": r"[A-Z]",
    "separators": r"[-_./]",
    "brackets": r"[<>{}()\[\]]",
}
# Binary features: whether a field of the finding matches a regex.
INDICATOR_FEATURES = {
    "hexadecimal": ("candidate", r"^\p{XDigit}++$"),
    "known_prefix": ("candidate", _KEY_PREFIX),
    "sample_path": ("path", _SAMPLE_PATHS),
    "settings_path": ("path", _SETTINGS_PATHS),
    "assigned": ("before", r"""[=:] ?["']?\z"""),
    "in_url": ("before", r"://[^\s/]*:\z"),
    "named_as_credential": ("before", rf"({_CREDENTIAL_WORDS})\W{{1,5}}\z"),
    "named_as_checksum": ("before", rf"({_CHECKSUM_WORDS})\W{{1,5}}\z"),
    "credential_nearby": ("around", _CREDENTIAL_WORDS),
    "sample_nearby": ("around", _SAMPLE_WORDS),
}

# Common words in placeholders and code identifiers; always included in the dictionary.
BASIC_WORDS = (
    "access account api auth change client config default environ example get handler here id "
    "insert key manager name none null password replace request secret service settings string "
    "token user value your"
)
_WORD_LENGTHS = range(3, 13)


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the word ``dictionary`` used to compute its features."""

    forest: RandomForestClassificationModel | None
    dictionary: DataFrame

    def score(self, findings_df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability that the candidate is a secret."""
        if self.forest is None:
            return findings_df.withColumn("score", F.lit(1.0))
        scored_df = self.forest.transform(_with_features(findings_df, self.dictionary))
        return scored_df.select(
            *findings_df.columns, vector_to_array("probability")[1].alias("score")
        )


def build_corpus_dictionary(docs_df: DataFrame, vocab_size: int = 20_000) -> DataFrame:
    """Return the ``vocab_size`` most frequent lower-cased ASCII ``word``s, plus ``BASIC_WORDS``."""
    quantifier = f"{{{_WORD_LENGTHS[0]},}}+"
    words_df = docs_df.select(
        F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-z]{quantifier}"), 0))
    )
    top_words_df = (
        words_df.toDF("word")
        .where(F.octet_length("word") <= _WORD_LENGTHS[-1])
        .groupBy(F.lower("word").alias("word"))
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(vocab_size)
    )
    basic_words_df = docs_df.sparkSession.range(1).select(
        F.explode(F.split(F.lit(BASIC_WORDS), " "))
    )
    return materialize(top_words_df.select("word").union(basic_words_df).distinct())


def train_secret_model(
    labelled_df: DataFrame,
    dictionary_df: DataFrame,
    max_findings: int = 50_000,
    seed: int = 0,
) -> SecretModel:
    """Fit a random forest on at most ``max_findings`` distinct labelled findings, sampled by hash.

    A finding has a ``candidate``, the text ``before`` and ``after`` it, its file's ``path`` and the
    label ``is_secret``. Null strings are treated as empty; unlabelled rows and other columns are
    ignored. If either class is missing, training is skipped and the model scores every candidate 1.
    """
    text_cols = [
        F.coalesce(c, F.lit("")).alias(c)
        for c in ("candidate", "before", "after", "path")
    ]
    findings_df = labelled_df.select(
        *text_cols, F.col("is_secret").cast("int").alias("label")
    ).dropna()
    sort_key = F.xxhash64(F.lit(seed), *findings_df.columns)
    findings_df = materialize(
        findings_df.distinct().orderBy(sort_key).limit(max_findings)
    )
    if findings_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
        return SecretModel(None, dictionary_df)
    # Bootstrap sampling depends on row order, so sort the capped training set in a single partition.
    train_df = (
        _with_features(findings_df, dictionary_df)
        .repartition(1)
        .sortWithinPartitions(sort_key)
    )
    classifier = RandomForestClassifier(
        numTrees=48, maxDepth=10, maxMemoryInMB=64, seed=seed
    )
    return SecretModel(
        classifier.fit(materialize(train_df.select("features", "label"))), dictionary_df
    )


def find_candidates(docs_df: DataFrame, path_col: Column | str = "source") -> DataFrame:
    """Return each ``candidate`` with its ``doc_id``, ``path``, span ``[start, end)`` and context.

    Label these rows to train a model on your own corpus.
    """
    docs_df = docs_df.select(
        "doc_id", F.col("text").cast("string"), F.concat_ws("", path_col).alias("path")
    )
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    gaps = F.col("gaps")
    next_gaps = F.slice("gaps", 2, F.size("gaps"))
    # Element i pairs candidate i with the preceding gap. The last element has only the trailing text.
    segments = F.arrays_zip(
        F.transform(gaps, lambda gap: F.length(gap)).alias("skipped"),
        matches.alias("candidate"),
        F.transform(gaps, lambda gap: F.right(gap, F.lit(CONTEXT_CHARS))).alias(
            "before"
        ),
        F.transform(next_gaps, lambda gap: gap.substr(1, CONTEXT_CHARS)).alias("after"),
    )
    candidates_df = (
        deduplicate_by_id(docs_df, "doc_id", "text", "path")
        .where(F.col("text").rlike(CANDIDATE_PATTERN))
        .withColumn("gaps", F.split(F.concat(F.lit("\n"), "text"), CANDIDATE_PATTERN))
        .select("doc_id", "path", F.posexplode(segments))
        .select("doc_id", "path", "pos", "col.*")
        .where(F.col("candidate").isNotNull())
    )
    cumulative_window = Window.partitionBy("doc_id").orderBy("pos")
    end = F.sum(F.col("skipped") + F.length("candidate")).over(cumulative_window) - 1
    return candidates_df.select(
        "doc_id",
        "path",
        (end - F.length("candidate")).cast("int").alias("start"),
        end.cast("int").alias("end"),
        "candidate",
        "before",
        "after",
    )


def scan_secrets(
    docs_df: DataFrame,
    model: SecretModel,
    path_col: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Score every candidate in ``docs_df``, reading each document's source path from ``path_col``.

    Returns ``doc_id``, the code point span ``[start, end)``, a ``preview`` of its first two
    characters, ``score`` and ``is_secret``. The full secrets are not included in the output.

    Null and empty texts have no candidates, and a null path is treated as empty. Null ids are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    return model.score(materialize(find_candidates(docs_df, path_col))).select(
        "doc_id",
        "start",
        "end",
        F.concat(F.substring("candidate", 1, 2), F.lit("...")).alias("preview"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(docs_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Return ``docs_df`` with each secret in ``text`` replaced by the ``REDACTED`` marker.

    ``n_chars``, if present, is recomputed for redacted rows. Other columns are unchanged.
    """
    spans_df = materialize_for_join(
        findings_df.where("is_secret")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")),
        entries=F.size("spans"),
    )
    text = F.col("row.text")
    retained_segments = F.zip_with(
        F.array_prepend(F.col("spans.end"), 0),
        F.array_append(F.col("spans.start"), F.length(text)),
        lambda start, end: text.substr(start + 1, end - start),
    )
    redacted_row = F.col("row").withField(
        "text", F.coalesce(F.array_join(retained_segments, REDACTED), text)
    )
    if "n_chars" in docs_df.columns:
        length = F.coalesce(
            F.length(F.array_join(retained_segments, REDACTED)), "row.n_chars"
        )
        redacted_row = redacted_row.withField("n_chars", length)
    nested_df = docs_df.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    return (
        nested_df.join(spans_df, "id", "left")
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def _build_features() -> Column:
    """Build a finding's feature array: length, dictionary coverage, rates and indicators."""
    candidate = F.col("candidate")
    length = F.greatest(F.length("candidate"), F.lit(1))
    before = F.lower(F.right("before", F.lit(CONTEXT_CHARS)))
    context = F.concat_ws(" ", before, F.lower(F.left("after", F.lit(CONTEXT_CHARS))))
    fields = {
        "candidate": candidate,
        "path": F.lower("path"),
        "before": before,
        "around": context,
    }
    rates = [
        F.regexp_count(candidate, F.lit(pattern)) / length
        for pattern in TRANSITIONS.values()
    ]
    indicators = F.array(
        *[
            F.rlike(fields[field], F.lit(pattern))
            for field, pattern in INDICATOR_FEATURES.values()
        ]
    )
    numeric_features = F.array(length, F.coalesce("coverage", F.lit(0.0)), *rates)
    return F.concat(numeric_features, indicators.cast("array<double>"))


def dictionary_coverage(
    candidates_df: DataFrame, dictionary_df: DataFrame
) -> DataFrame:
    """Return the fraction of each ``candidate``'s characters covered by dictionary words.

    ``key`` is the candidate's hash. Candidates that contain no dictionary word are omitted.
    """
    letter_runs = F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,62}"), 0)
    runs_df = (
        candidates_df.select(F.xxhash64("candidate").alias("key"), "candidate")
        .dropDuplicates(["key"])
        .select("key", F.length("candidate"), F.posexplode(letter_runs))
        .toDF("key", "length", "number", "run")
    )
    offset, size = F.col("at"), F.col("size")
    substrings_df = (
        runs_df.withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length("run") - _WORD_LENGTHS[0]))
        )
        .withColumn("size", F.explode(F.lit(list(_WORD_LENGTHS))))
        .where(offset + size <= F.length("run"))
        .withColumn("word", F.col("run").substr(offset + 1, size))
    )
    # A run has at most 62 letters, so a mask with one bit per letter fits in a long.
    coverage_mask = F.expr("shiftleft(shiftleft(1L, size) - 1, at)")
    return (
        salted_join(
            substrings_df, dictionary_df.select("word"), ["word"], "key", "left_semi"
        )
        .groupBy("key", "length", "number")
        .agg(F.bit_count(F.bit_or(coverage_mask)).alias("letters"))
        .groupBy("key", "length")
        .agg((F.sum("letters") / F.col("length")).alias("coverage"))
        .drop("length")
    )


def _with_features(findings_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    keyed_df = findings_df.withColumn("key", F.xxhash64("candidate"))
    coverage_df = materialize(dictionary_coverage(findings_df, dictionary_df))
    joined_df = salted_join(
        keyed_df, coverage_df, ["key"], F.struct(*findings_df.columns), "left"
    )
    return joined_df.withColumn("features", array_to_vector(_build_features()))
