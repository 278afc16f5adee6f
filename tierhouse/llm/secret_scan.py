"""Secret scanning, with a random forest to filter out false positives.

A high-recall regex extracts candidates: long unbroken tokens and the right-hand sides of assignments.
Features include each candidate's length, character class transitions, dictionary word coverage,
file path and surrounding keywords. The forest is trained on labelled findings and then compiled
to a single SQL expression, so a scan is one pass using only built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tierhouse.llm.columns import (
    let,
    prefix_scan,
    temp_column_name,
    text_digest,
    text_or_empty,
    split_words,
)
from tierhouse.llm.labels import hash_sample
from tierhouse.llm.runtime import store, materialize_with_metrics
from tierhouse.operators.joins import salted_join

ASSIGNMENT_PATTERN = r"""[=:] ?["']?"""
CANDIDATE_PATTERN = rf"""{ASSIGNMENT_PATTERN}[^\s"',;]{{8,}}+|[\w+/-]{{16,}}+(?:\.[\w-]{{16,}}+){{0,2}}={{0,2}}"""
CONTEXT_CHARS = 40
SHORTEST_WORD, LONGEST_WORD = 3, 10

# Context keywords that suggest a real secret or a benign value, and path substrings typical of each.
SECRET_KEYWORDS = (
    "api",
    "auth",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "private",
    "pwd",
    "secret",
    "token",
)
BENIGN_KEYWORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "example",
    "hash",
    "order",
    "request",
    "sample",
    "sha",
    "uuid",
)
CONFIG_PATH_KEYWORDS = (
    "conf",
    "credential",
    "deploy",
    "env",
    "ini",
    "pem",
    "properties",
    "secret",
    "setting",
    "yaml",
    "yml",
)
SAMPLE_PATH_KEYWORDS = (
    "doc",
    "example",
    "fixture",
    "lock",
    "mock",
    "readme",
    "sample",
    "test",
    "vendor",
)
# Words common in placeholders and identifiers, which may be missing from a prose corpus.
CODE_WORDS = (
    "access",
    "change",
    "default",
    "from",
    "get",
    "here",
    "insert",
    "name",
    "read",
    "user",
    "value",
    "your",
)


class SecretModel(NamedTuple):
    """A random forest as SQL expressions over a feature array ``f``, and the dictionary used to build the features."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]


def get_common_words(docs: DataFrame, size: int = 5000) -> list[str]:
    """Return the ``size`` most frequent words of 3 to 10 ASCII letters in the corpus, lowercased."""
    word_counts = (
        docs.select(explode(split_words(text_or_empty())).alias("word"))
        .groupBy("word")
        .count()
    )
    alphabetic = word_counts.filter(
        col("word").rlike(rf"\A[A-Za-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}\z")
    )
    totals = alphabetic.groupBy(lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )
    return [
        row.word for row in totals.orderBy(desc("count"), "word").limit(size).collect()
    ]


def find_secret_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Extract all candidate secrets, ready for labelling.

    Returns ``doc_id``, the code point offsets ``start`` and ``end`` (exclusive), ``path`` (read from the column
    named by that argument), and the ``value`` with its same-line context in ``before`` and ``after``.
    """
    # Wrap each match in delimiters so that a single split yields alternating non-matches and matches.
    delimited = regexp_replace(
        replace(text_or_empty(), lit("\0"), lit(" ")), CANDIDATE_PATTERN, "\0$0\0"
    )

    def build_candidate(parts: Column, end_offsets: Column, idx: Column) -> Column:
        def build_struct(prefix: Column) -> Column:
            length = F.length(parts[idx]) - F.length(prefix)
            before = F.right(concat(parts[idx - 1], prefix), lit(CONTEXT_CHARS))
            return struct(
                (end_offsets[idx] - length).alias("start"),
                end_offsets[idx].alias("end"),
                substring_index(before, "\n", -1).alias("before"),
                F.right(parts[idx], length).alias("value"),
                substring_index(
                    F.left(parts[idx + 1], lit(CONTEXT_CHARS)), "\n", 1
                ).alias("after"),
            )

        return let(
            regexp_extract(parts[idx], f"^{ASSIGNMENT_PATTERN}", 0), build_struct
        )

    def extract_candidates(parts: Column) -> Column:
        match_indices = when(
            F.size(parts) > 1, sequence(lit(1), F.size(parts) - 2, lit(2))
        )
        end_offsets = prefix_scan(
            transform(parts, lambda part: F.length(part)),
            lambda left, right: left + right,
        )
        return let(
            end_offsets,
            lambda offsets: transform(
                match_indices, lambda idx: build_candidate(parts, offsets, idx)
            ),
        )

    path_col = col(path) if path else lit(None)
    return docs.select(
        "doc_id",
        path_col.cast("string").alias("path"),
        inline(let(split(delimited, "\0"), extract_candidates)),
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_examples: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 8,
) -> SecretModel:
    """Train a model on a hash-based sample of at most ``max_examples`` findings.

    Each finding has the ``path``, ``before``, ``value`` and ``after`` columns of :func:`find_secret_candidates`,
    and a ``label`` of 1 for a real secret or 0 for a false positive. Rows with any other label or a null value
    are skipped. With no training examples, every candidate scores 0.5.
    """
    words = {
        word.lower()
        for word in (*dictionary, *SECRET_KEYWORDS, *BENIGN_KEYWORDS, *CODE_WORDS)
    }
    valid_words = tuple(sorted(word for word in words if re.fullmatch("[a-z]+", word)))
    fields = ("value", "before", "after", "path", "label")
    valid_findings = findings.withColumn("label", col("label").cast("double")).filter(
        "label IN (0, 1) AND value IS NOT NULL"
    )
    sample = hash_sample(valid_findings.select(*fields), fields, max_examples)
    examples, metrics = materialize_with_metrics(
        sample.select("label", _build_features(valid_words).alias("f")),
        "findings",
        n=count("*"),
    )
    if not metrics["n"]:
        return SecretModel(("0.5D",), valid_words)
    # With 0/1 labels, regression splits are equivalent to Gini impurity splits and the leaves are probabilities.
    forest = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=0
    )
    fitted = forest.fit(
        examples.select("label", array_to_vector("f").alias("features"))
    )
    return SecretModel(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in fitted.trees
        ),
        valid_words,
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Score the output of :func:`find_secret_candidates` and keep candidates scoring at least ``threshold``.

    Returns ``doc_id``, ``start``, ``end``, ``score`` and ``value_sha256``. The secret itself is omitted; use
    the hash to match repeated occurrences. Null or empty texts have no findings, a null path is treated
    as a path with no keywords, and duplicate rows produce duplicate findings.
    """
    score_expr = f"transform(array(features), f -> ({' + '.join(model.trees)}) / {len(model.trees)})"
    candidates = find_secret_candidates(docs, path).withColumn(
        "features", _build_features(model.dictionary)
    )
    # explode() blocks filter pushdown, which would otherwise evaluate each score twice.
    scored = candidates.selectExpr(
        "doc_id", "start", "end", "value", f"explode({score_expr}) AS score"
    )
    findings = scored.filter(col("score") >= threshold)
    return findings.select(
        "doc_id", "start", "end", "score", sha2("value", 256).alias("value_sha256")
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret found by :func:`scan_secrets` with ``mask``, preserving all rows and other columns.

    Texts without findings, including null and empty ones, are unchanged. The join key is built from text
    and path, so null and duplicate ids are safe.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    path_col = (col(path) if path else lit(None)).cast("string")
    join_key = concat(text_digest(), coalesce(path_col, lit("")).cast("binary"))
    findings = scan_secrets(
        docs.select(join_key.alias("doc_id"), "text", path_col.alias("path")),
        model,
        "path",
        threshold,
    )
    spans_by_file = findings.groupBy(col("doc_id").alias(key_col)).agg(
        sort_array(collect_set(struct("start", "end"))).alias(spans_col)
    )
    segment_starts = array_prepend(f"{spans_col}.end", 0)
    segment_ends = array_append(f"{spans_col}.start", F.length("text"))
    clean_segments = zip_with(
        segment_starts,
        segment_ends,
        lambda start, end: substring("text", start + 1, end - start),
    )
    joined = salted_join(
        docs.withColumn(key_col, join_key), store(spans_by_file, "secrets"), [key_col]
    )
    return joined.withColumn(
        "text", coalesce(array_join(clean_segments, mask), "text")
    ).drop(key_col, spans_col)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a decision tree's debug string, which lists nodes depth first, to nested SQL ``IF`` expressions."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(f[{feature}] <= {float(threshold)!r}D, {left_sql}, {right_sql})"


def _build_features(dictionary: Sequence[str]) -> Column:
    value = col("value")
    length = greatest(F.length("value"), lit(1))
    before, after, path = (
        lower(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def has_preceding_keyword(keywords: Sequence[str], max_words: int) -> Column:
        return before.rlike(
            f"(?:{'|'.join(keywords)})s?(?:[^a-z]+[a-z]+){{0,{max_words - 1}}}[^a-z]*$"
        )

    features = [
        length,
        # Character transitions: letter/digit changes, case changes, symbols and repeated characters.
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[0-9A-Fa-f]"),
        _count_dictionary_chars(dictionary) / length,
        path.rlike("|".join(CONFIG_PATH_KEYWORDS)),
        path.rlike("|".join(SAMPLE_PATH_KEYWORDS)),
        has_preceding_keyword(SECRET_KEYWORDS, 1),
        has_preceding_keyword(SECRET_KEYWORDS, 4),
        has_preceding_keyword(BENIGN_KEYWORDS, 2),
        after.rlike(rf"\b(?:{'|'.join(BENIGN_KEYWORDS)})\b"),
        before.rlike(f"{ASSIGNMENT_PATTERN}$"),
    ]
    return array(*(feature.cast("double") for feature in features))


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` that are covered by at least one dictionary word."""
    words_sql = ", ".join(f"'{word}'" for word in dictionary)
    return expr(f"""aggregate(
            transform(
                regexp_extract_all(lower(value), '(?s)(?=([a-z]{{0,{LONGEST_WORD}}})).'),
                ahead -> IF(length(ahead) < {SHORTEST_WORD}, 0,
                    array_max(filter(sequence({SHORTEST_WORD}, length(ahead)), n -> left(ahead, n) IN ({words_sql}))))),
            named_struct('covered', 0, 'reach', 0),
            (so_far, word) -> named_struct(
                'covered', so_far.covered + IF(greatest(so_far.reach, word) > 0, 1, 0),
                'reach', greatest(so_far.reach, word, 1) - 1),
            so_far -> so_far.covered)""")
